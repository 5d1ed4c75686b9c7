"""Arithmetic, parsing and calendar features for UTC ``TIMESTAMP_NTZ`` values.

No expression uses a timezone-aware timestamp, so results are independent of the session time zone.
"""

from airweft.functions.scalars import text

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Supported timestamp formats. Group 1 captures the local timestamp, group 2 its UTC offset.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_OFFSET_PATTERN = r"Z|[+-](?:0\d|1[0-7]):[0-5]\d|[+-]18:00"
_SHORT_OFFSET_PATTERN = r"[+-](?:0\d|1[0-7])(?:[0-5]\d)?"
MINUTE_TIMESTAMP_PATTERN = rf"^({_DATE_PATTERN}T\d\d:\d\d)()\z"
SECOND_TIMESTAMP_PATTERN = (
    rf"^({_DATE_PATTERN}[ T]\d\d:\d\d:\d\d)({_OFFSET_PATTERN})?\z"
)
CSV_TIMESTAMP_PATTERN = (
    rf"^({_DATE_PATTERN}[ T]\d\d:\d\d(?::\d\d)?)({_OFFSET_PATTERN})?\z"
)
ISO_TIMESTAMP_PATTERN = rf"^({_DATE_PATTERN}(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?|\z))({_OFFSET_PATTERN}|{_SHORT_OFFSET_PATTERN})?\z"


def add_hours(ts: str, hours: str | int) -> str:
    """Add a whole number of hours, which may be negative, to ``ts``."""
    return f"({ts} + INTERVAL '1' HOUR * ({hours}))"


def floor_hour(ts: str) -> str:
    """Truncate ``ts`` to the start of the hour."""
    return add_hours(f"CAST(CAST({ts} AS DATE) AS TIMESTAMP_NTZ)", f"hour({ts})")


def seconds_between(start: str, end: str) -> str:
    """Return the exact, signed number of seconds from ``start`` to ``end`` as a decimal."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def parse_local_timestamp(value: str, pattern: str) -> str:
    """Parse a string as a local timestamp, ignoring its offset; null unless ``pattern`` matches."""
    return f"try_cast(regexp_extract({value}, {text(pattern)}, 1) AS TIMESTAMP_NTZ)"


def parse_utc_timestamp(
    value: str, pattern: str = ISO_TIMESTAMP_PATTERN, zone: str | None = None
) -> str:
    """Parse a string as a UTC timestamp; null unless ``pattern`` matches.

    An explicit offset takes precedence. Otherwise the timestamp is interpreted in ``zone``, an
    expression that evaluates to a valid time zone name or null, or in UTC if ``zone`` is omitted.
    Local times in a daylight saving gap or overlap use the offset in effect before the transition.
    """
    local_ts = parse_local_timestamp(value, pattern)
    offset = f"regexp_extract({value}, {text(pattern)}, 2)"
    fallback_ts = f"convert_timezone({zone}, 'UTC', {local_ts})" if zone else local_ts
    return f"""CASE WHEN endswith({value}, 'Z') THEN {local_ts}
                    WHEN {offset} = '' THEN {fallback_ts}
                    ELSE convert_timezone({offset}, 'UTC', {local_ts}) END"""


def calendar_features(ts: str = "ts") -> dict[str, str]:
    """Return hour, day of month, day of week (Monday is 0), ISO week and month by column name."""
    return {
        "hour": f"hour({ts})",
        "day": f"dayofmonth({ts})",
        "day_of_week": f"weekday({ts})",
        "week_of_year": f"weekofyear({ts})",
        "month": f"month({ts})",
    }


def cyclical_features(ts: str = "ts") -> dict[str, str]:
    """Return sine and cosine encodings of hour and month, so 23:00 is adjacent to midnight."""
    return {
        f"{part}_{trig_func}": f"{trig_func}(2 * pi() * {part}({ts}) / {period})"
        for part, period in (("hour", 24), ("month", 12))
        for trig_func in ("sin", "cos")
    }

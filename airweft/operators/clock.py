"""Time-based row selection: the latest row, the current hour and windows around a timestamp."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from airweft.functions.scalars import array
from airweft.functions.times import floor_hour, add_hours
from airweft.operators.frames import with_expressions, keep_last, project, aggregate_by
from airweft.operators.layout import get_layout, compute_layout, site_sizes, with_layout
from airweft.operators.series import join_per_site, with_site_aggregates
from airweft.schemas import KEY_COLUMNS
from airweft.session import checkpoint

_MAX_TIMESTAMP = "TIMESTAMP_NTZ '+99999-01-01 00:00:00'"


def latest_rows(df: DataFrame) -> DataFrame:
    """Return the latest row for each site."""
    return keep_last(df, ["site_id"], "ts")


def current_hour(
    df: DataFrame, as_of: str, by: Sequence[str] = ("site_id",)
) -> DataFrame:
    """Return each group's row for the hour of ``as_of``, or else its latest row, past or future."""
    return keep_last(df, by, f"if(ts = {floor_hour(as_of)}, {_MAX_TIMESTAMP}, ts)")


def next_hours(df: DataFrame, as_of: str, limit: int) -> DataFrame:
    """Return each site's first ``limit`` rows strictly after ``as_of``, with a 1-based ``step``."""
    future_df = df.filter(f"ts > {as_of}")
    numbered_df = with_expressions(
        future_df, step="row_number() OVER (PARTITION BY site_id ORDER BY ts)"
    )
    return numbered_df.filter(f"step <= {limit}")


def trailing_window(
    df: DataFrame, hours: int = 24, inclusive: bool = True
) -> DataFrame:
    """Return the rows with a non-null AQI in the ``hours`` up to each site's latest AQI.

    ``inclusive`` keeps the row that falls exactly on the start of the window.
    """
    valid_df = with_site_aggregates(df.filter("aqi IS NOT NULL"), _end="max(ts)")
    return valid_df.filter(
        f"ts {'>=' if inclusive else '>'} {add_hours('_end', -hours)}"
    ).drop("_end")


def last_hours(df: DataFrame, hours: int) -> DataFrame:
    """Return the rows within ``hours`` of each site's latest timestamp. Duplicates are allowed."""
    end_times_df = aggregate_by(df, ["site_id"], _end="max(ts)")
    joined_df = join_per_site(with_layout(df), end_times_df, numbers_per_site=1)
    return joined_df.filter(f"ts >= {add_hours('_end', -hours)}").drop("_end")


def compact_history(history_df: DataFrame, hours: int = 0) -> DataFrame:
    """Compact the history, preserving the features of the ``hours`` up to each site's latest AQI.

    That window and the row before it are kept. All earlier rows collapse into one, as do all later
    rows, holding each measure's nearest non-null value for gap filling. The current state of all
    sites thus takes three aggregations with map-side combine and no window function over the full
    history. ``history_df`` may contain duplicates. Sites without any AQI are dropped.
    """
    sizes_df = checkpoint(site_sizes(history_df, _end="max(if(aqi IS NULL, NULL, ts))"))
    history_df = compute_layout(history_df, sizes_df).mark(history_df)
    window_start = add_hours("_end", -hours)
    end_times_df = sizes_df.filter("_end IS NOT NULL").select("site_id", "_end")
    bounds_df = aggregate_by(
        join_per_site(history_df, end_times_df, numbers_per_site=1),
        ["site_id", "_end"],
        _first=f"coalesce(max(if(ts < {window_start}, ts, NULL)), {window_start})",
    )
    one_microsecond = "INTERVAL '0.000001' SECOND"
    clamped_df = with_expressions(
        join_per_site(history_df, bounds_df, numbers_per_site=2),
        ts=f"least(greatest(ts, _first - {one_microsecond}), _end + {one_microsecond})",
        _distance="abs(ts - _end)",
    )
    nearest_exprs = {
        name: f"min_by({name}, if({name} IS NULL, NULL, _distance))"
        for name in history_df.columns
        if name not in KEY_COLUMNS
    }
    compacted_df = aggregate_by(
        clamped_df, KEY_COLUMNS, **{**nearest_exprs, "aqi": "min_by(aqi, _distance)"}
    )
    return get_layout(history_df).shortened().mark(compacted_df)


def lookup_at_offsets(
    df: DataFrame, column: str, lag_hours: Mapping[str, int]
) -> DataFrame:
    """Return ``column`` per site and timestamp, plus one lagged column per ``lag_hours`` entry.

    A negative lag looks ahead. The value is null if the exact hour is missing. Each row is exploded
    to the timestamps that need its value, and a single aggregation collects them. This needs no
    sort or join, avoids skew from long series, and deduplicates the input.
    """
    offsets = array(sorted({0, *lag_hours.values()}))
    shifted_df = with_expressions(
        project(df, *KEY_COLUMNS, column, _shift=f"explode({offsets})"),
        ts=add_hours("ts", "_shift"),
    )
    lag_exprs = {
        name: f"max(if(_shift = {hours}, {column}, NULL))"
        for name, hours in {column: 0, **lag_hours}.items()
    }
    lagged_df = aggregate_by(
        shifted_df, KEY_COLUMNS, **lag_exprs, _exists="any(_shift = 0)"
    )
    return lagged_df.filter("_exists").drop("_exists")

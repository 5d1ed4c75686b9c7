"""Decode weather and air-quality responses, which hold parallel arrays of local times and measures."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airweft.functions.documents import parse_json_body
from airweft.functions.scalars import bind, finite_or_null, evaluate_once
from airweft.functions.times import MINUTE_TIMESTAMP_PATTERN, parse_local_timestamp
from airweft.operators.frames import with_expressions, keep_last, project
from airweft.sources.landing import Landing
from airweft.sources.quality import find_invalid_responses

_IS_VALID_TIME = (
    f"{parse_local_timestamp('entry', MINUTE_TIMESTAMP_PATTERN)} IS NOT NULL"
)


@dataclass(frozen=True)
class HourlyFeed:
    """An hourly API feed: its landing table and the provider's array field for each measure."""

    table: str
    arrays: Mapping[str, str]

    @property
    def schema(self) -> str:
        """The DDL schema of the response fields to parse."""
        array_fields = "".join(
            f", {field}: ARRAY<DOUBLE>" for field in self.arrays.values()
        )
        return f"utc_offset_seconds DOUBLE, hourly STRUCT<time: ARRAY<STRING>{array_fields}>"

    def only(self, *measures: str) -> "HourlyFeed":
        """Return a copy of this feed that parses only the given measures."""
        selected_arrays = {
            name: field for name, field in self.arrays.items() if name in measures
        }
        return HourlyFeed(self.table, selected_arrays)

    def replies(self, landing: Landing, request_kind: str) -> DataFrame:
        """Read the responses for one request kind: ``archive``, ``current`` or ``forecast``."""
        responses_df = landing.table(self.table)
        return responses_df.filter(responses_df.request_kind == request_kind)

    def decode(self, responses_df: DataFrame) -> DataFrame:
        """Return one row per response and hour with UTC ``ts``, measures and non-body columns.

        Unparseable timestamps are dropped, and duplicates keep the last entry. A measure is null
        if its array is missing or too short, or the value is not a finite number. Each response is
        processed within its own row, without a shuffle, so streaming DataFrames are supported.
        """
        passthrough_columns = [name for name in responses_df.columns if name != "body"]
        arrays_df = project(
            with_expressions(responses_df, reply=parse_json_body("body", self.schema)),
            *passthrough_columns,
            utc_offset="coalesce(try_cast(reply.utc_offset_seconds AS INT), 0)",
            local_time="reply.hourly.time",
            entry="sequence(1, greatest(size(reply.hourly.time), 1))",
            **{
                name: f"coalesce(reply.hourly.{field}, array())"
                for name, field in self.arrays.items()
            },
        )
        deduplicated_entries = bind(
            "by_time",
            f"sort_array(arrays_zip({', '.join(['local_time', 'entry', *self.arrays])}))",
            "filter(by_time, (item, n) -> NOT item.local_time <=> get(by_time, n + 1).local_time)",
        )
        hourly_df = project(
            arrays_df.selectExpr(
                *passthrough_columns, "utc_offset", f"inline({deduplicated_entries})"
            ),
            *passthrough_columns,
            ts=evaluate_once(
                f"{parse_local_timestamp('local_time', MINUTE_TIMESTAMP_PATTERN)} - INTERVAL '1' SECOND * utc_offset"
            ),
            **{name: finite_or_null(name) for name in self.arrays},
        )
        return hourly_df.filter("ts IS NOT NULL")

    def decode_newest(
        self, responses_df: DataFrame, by: Sequence[str] = ("site_id",)
    ) -> DataFrame:
        """Decode each group's latest response, by ``payload_id``, that has a valid timestamp.

        Only the time array is parsed for the other responses.
        """
        times_expr = f"{parse_json_body('body', 'hourly STRUCT<time: ARRAY<STRING>>')}.hourly.time"
        has_valid_time = f"exists({times_expr}, entry -> {_IS_VALID_TIME})"
        return self.decode(
            keep_last(responses_df.filter(has_valid_time), by, "payload_id")
        )

    def newest_forecast(self, landing: Landing) -> DataFrame:
        """Return the hourly rows of each site's latest valid forecast."""
        return self.decode_newest(self.replies(landing, "forecast"))

    def unusable(self, responses_df: DataFrame) -> DataFrame:
        """Return one data quality issue for each response that decodes to no rows."""
        checks = {"no valid time": _IS_VALID_TIME}
        return find_invalid_responses(
            responses_df, self.table, "payload_id", self.schema, "hourly.time", checks
        )


# Each feed maps measure columns to the provider's array field names.
WEATHER_FEED = HourlyFeed(
    "weather_payloads",
    {
        "temperature": "temperature_2m",
        "humidity": "relative_humidity_2m",
        "wind_speed": "wind_speed_10m",
        "pressure": "surface_pressure",
        "rainfall": "precipitation",
    },
)
AIR_FEED = HourlyFeed(
    "air_payloads",
    {
        "modeled_pm25": "pm2_5",
        "modeled_pm10": "pm10",
        "ozone": "ozone",
        "no2": "nitrogen_dioxide",
        "nitric_oxide": "nitrogen_monoxide",
        "so2": "sulphur_dioxide",
        "co": "carbon_monoxide",
        "aqi": "us_aqi",
    },
)
HOURLY_FEEDS = (WEATHER_FEED, AIR_FEED)

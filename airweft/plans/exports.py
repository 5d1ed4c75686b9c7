"""CSV and JSON exports of the hourly history for consumers outside Spark."""

from pyspark.sql import DataFrame

from airweft.functions.scalars import struct
from airweft.operators.frames import with_expressions, project, aggregate_by
from airweft.operators.series import join_per_site
from airweft.schemas import MEASURE_COLUMNS, WEATHER_COLUMNS, double_columns_ddl
from airweft.sinks.files import export_csv, export_json, read_json

POLLUTANTS = tuple(name for name in MEASURE_COLUMNS if name not in WEATHER_COLUMNS)

DAY_DOCUMENT_SCHEMA = f"""
    site_id BIGINT, obs_date DATE,
    hours ARRAY<STRUCT<timestamp: STRING, weather: STRUCT<{double_columns_ddl(WEATHER_COLUMNS)}>,
                       pollutants: STRUCT<{double_columns_ddl(POLLUTANTS)}>>>
"""


def export_history_csv(
    history_df: DataFrame, sites_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write one CSV row per site and hour, including the site name, and read the export back."""
    site_names_df = project(sites_df, "site_id", site_name="nullif(site_name, '')")
    enriched_df = join_per_site(history_df, site_names_df, how="left")
    return export_csv(
        enriched_df.selectExpr("site_id", "site_name", "ts", *MEASURE_COLUMNS),
        output_dir,
    )


def export_history_json(history_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one nested JSON document per site and UTC date, and read the export back."""
    hour_struct = struct(
        timestamp="ts",
        weather=f"struct({', '.join(WEATHER_COLUMNS)})",
        pollutants=f"struct({', '.join(POLLUTANTS)})",
    )
    daily_df = aggregate_by(
        with_expressions(history_df, obs_date="date(ts)"),
        ["site_id", "obs_date"],
        hours=f"sort_array(collect_list({hour_struct}))",
    )
    export_json(daily_df, output_dir)
    return read_json(history_df.sparkSession, output_dir, DAY_DOCUMENT_SCHEMA)


def summarise_exported_days(documents_df: DataFrame) -> DataFrame:
    """Return each exported day's hour count, first and last timestamps, null count and max AQI."""
    null_count_expr = " + ".join(
        f"int(hour.{'weather' if name in WEATHER_COLUMNS else 'pollutants'}.{name} IS NULL)"
        for name in MEASURE_COLUMNS
    )
    return project(
        documents_df,
        "site_id",
        "obs_date",
        n_hours="bigint(size(hours))",
        first_timestamp="element_at(hours, 1).timestamp",
        last_timestamp="element_at(hours, -1).timestamp",
        n_nulls=f"aggregate(hours, 0L, (total, hour) -> total + {null_count_expr})",
        max_aqi="array_max(hours.pollutants.aqi)",
    )

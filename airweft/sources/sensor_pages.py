"""Decode the sensor network's paginated responses: locations and historical measurements."""

from datetime import date

from pyspark.sql import DataFrame

from airweft.functions.documents import parse_json_body
from airweft.functions.scalars import finite_or_null, evaluate_once, text
from airweft.functions.times import parse_utc_timestamp
from airweft.operators.frames import keep_last, project
from airweft.sources.quality import find_invalid_responses

PAGE_TABLES = ("location_pages", "measurement_pages")
BACKFILL_START = date(2024, 1, 1)
UNNAMED_LOCATION = "Unknown Location"

LOCATION_PAGE_SCHEMA = """
    results ARRAY<STRUCT<
        id: BIGINT, name: STRING, coordinates: STRUCT<latitude: DOUBLE, longitude: DOUBLE>,
        sensors: ARRAY<STRUCT<id: BIGINT, parameter: STRUCT<name: STRING>>>>>
"""
MEASUREMENT_PAGE_SCHEMA = """
    results ARRAY<STRUCT<value: DOUBLE, period: STRUCT<datetimeFrom: STRUCT<utc: STRING>>>>
"""


def decode_locations(pages_df: DataFrame) -> DataFrame:
    """Return one row per location, keeping its last entry on the latest page that lists it."""
    results_expr = f"{parse_json_body('body', LOCATION_PAGE_SCHEMA)}.results"
    entries_df = project(
        pages_df.selectExpr(
            "page_id", f"posexplode({results_expr}) AS (entry_number, entry)"
        ),
        "page_id",
        "entry_number",
        location_id="entry.id",
        location_name=f"coalesce(entry.name, {text(UNNAMED_LOCATION)})",
        latitude="entry.coordinates.latitude",
        longitude="entry.coordinates.longitude",
        sensors="entry.sensors",
    ).filter("location_id IS NOT NULL")
    latest_df = keep_last(entries_df, ["location_id"], "struct(page_id, entry_number)")
    return latest_df.drop("page_id", "entry_number")


def get_sensors_by_parameter(
    locations_df: DataFrame, parameter: str = "pm25"
) -> DataFrame:
    """Return one row per location and sensor whose parameter name exactly matches ``parameter``."""
    sensor_filter = (
        f"sensor.id IS NOT NULL AND sensor.parameter.name = {text(parameter)}"
    )
    return locations_df.selectExpr(
        "location_id",
        f"explode(array_distinct(filter(sensors, sensor -> {sensor_filter}).id)) AS sensor_id",
        "location_name",
        "latitude",
        "longitude",
    )


def decode_measurements(
    pages_df: DataFrame, start_date: date = BACKFILL_START, end_date: date | None = None
) -> DataFrame:
    """Return one row per entry with a finite value, dated ``start_date`` to ``end_date`` inclusive.

    ``end_date`` defaults to the day before each page was fetched, which is the last complete day.
    ``entry_number`` is the entry's 1-based position on its page.
    """
    results_expr = f"{parse_json_body('body', MEASUREMENT_PAGE_SCHEMA)}.results"
    readings_df = project(
        pages_df.selectExpr(
            "page_id", "sensor_id", "fetched_at", f"posexplode({results_expr})"
        ),
        "fetched_at",
        "page_id",
        entry_number="pos + 1",
        sensor_id="sensor_id",
        ts=evaluate_once(parse_utc_timestamp("col.period.datetimeFrom.utc")),
        ground_pm25=finite_or_null("col.value"),
    )
    in_range = _in_date_range_expr("ts", start_date, end_date)
    return readings_df.filter(f"ground_pm25 IS NOT NULL AND {in_range}").drop(
        "fetched_at"
    )


def find_invalid_pages(
    pages_df: DataFrame,
    source: str,
    start_date: date = BACKFILL_START,
    end_date: date | None = None,
) -> DataFrame:
    """Return one issue per page that decodes to no rows; ``source`` is one of ``PAGE_TABLES``."""
    if source == "location_pages":
        schema = LOCATION_PAGE_SCHEMA
        checks = {"no location id": "entry.id IS NOT NULL"}
    else:
        schema = MEASUREMENT_PAGE_SCHEMA
        ts_expr = parse_utc_timestamp("entry.period.datetimeFrom.utc")
        has_value = f"{finite_or_null('entry.value')} IS NOT NULL"
        checks = {
            "no valid time": f"{ts_expr} IS NOT NULL",
            "no value": has_value,
            "no entry in range": f"{has_value} AND {_in_date_range_expr(ts_expr, start_date, end_date)}",
        }
    return find_invalid_responses(
        pages_df, source, "page_id", schema, "results", checks
    )


def _in_date_range_expr(ts_expr: str, start_date: date, end_date: date | None) -> str:
    end_expr = f"DATE '{end_date}'" if end_date else "date_sub(date(fetched_at), 1)"
    return f"date({ts_expr}) BETWEEN DATE '{start_date}' AND {end_expr}"

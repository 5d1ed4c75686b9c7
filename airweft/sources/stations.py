"""Decode the responses from each site's ground station."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airweft.functions.documents import extract_json_string, parse_json_body
from airweft.functions.scalars import finite_or_null, evaluate_once, text
from airweft.functions.times import (
    SECOND_TIMESTAMP_PATTERN,
    seconds_between,
    parse_utc_timestamp,
)
from airweft.operators.frames import with_expressions, keep_last, project

STATION_FEED_SCHEMA = """
    status STRING,
    data STRUCT<aqi: DOUBLE, dominentpol: STRING, city: STRUCT<name: STRING, geo: ARRAY<DOUBLE>>,
                time: STRUCT<s: STRING>, iaqi: MAP<STRING, STRUCT<v: DOUBLE>>>
"""


def decode_station_feeds(feeds_df: DataFrame) -> DataFrame:
    """Return one row per feed and pollutant, or a single row if a feed failed or has no pollutants."""
    id_columns = ("feed_id", "site_id")
    is_ok = "reply.status <=> 'ok'"
    error_expr = f"coalesce({extract_json_string('body', 'data')}, 'unreadable')"
    parsed_df = project(
        with_expressions(feeds_df, reply=parse_json_body("body", STATION_FEED_SCHEMA)),
        *id_columns,
        is_ok=is_ok,
        data=f"if({is_ok}, reply.data, NULL)",
        error_text=f"if({is_ok}, NULL, {error_expr})",
    )
    return project(
        parsed_df.selectExpr("*", "explode_outer(data.iaqi) AS (pollutant, entry)"),
        *id_columns,
        "is_ok",
        station_name="data.city.name",
        latitude="get(data.city.geo, 0)",
        longitude="get(data.city.geo, 1)",
        local_time="data.time.s",
        aqi="data.aqi",
        dominant="if(is_ok, coalesce(data.dominentpol, 'N/A'), NULL)",
        pollutant="pollutant",
        reading="entry.v",
        error_text="error_text",
    )


def get_latest_station_pm25(feeds_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the PM2.5 reading of each group's latest successful feed, or null if it has none."""
    successful_df = _parse_successful_feeds(
        feeds_df, "iaqi: STRUCT<pm25: STRUCT<v: DOUBLE>>"
    )
    readings_df = project(
        successful_df, *by, "feed_id", ground_pm25=finite_or_null("data.iaqi.pm25.v")
    )
    return keep_last(readings_df, by, "feed_id").drop("feed_id")


def convert_station_times_to_utc(feeds_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Return each successful feed's station timestamp in UTC and its age at fetch time.

    A timestamp without an offset uses the site's time zone, and is null if that zone is unknown.
    """
    supported_zones = ", ".join(
        map(text, _get_supported_timezones(feeds_df.sparkSession))
    )
    zones_df = project(
        sites_df,
        "site_id",
        zone=f"if(time_zone IN ({supported_zones}), time_zone, NULL)",
    )
    local_times_df = with_expressions(
        _parse_successful_feeds(feeds_df, "time: STRUCT<s: STRING>"),
        local_time="data.time.s",
    )
    utc_times_df = with_expressions(
        local_times_df.join(zones_df, "site_id", "left"),
        ts=parse_utc_timestamp("local_time", SECOND_TIMESTAMP_PATTERN, "zone"),
    )
    age_expr = f"bigint(floor({seconds_between('ts', 'fetched_at')}))"
    return project(
        utc_times_df, "feed_id", "site_id", "local_time", "ts", age_seconds=age_expr
    )


def _parse_successful_feeds(feeds_df: DataFrame, data_fields: str) -> DataFrame:
    """Return the feeds with status ``ok``, parsing only the given fields of ``data``."""
    response_expr = parse_json_body(
        "body", f"status STRING, data STRUCT<{data_fields}>"
    )
    parsed_df = with_expressions(feeds_df, reply=evaluate_once(response_expr)).filter(
        "reply.status = 'ok'"
    )
    return parsed_df.selectExpr(*feeds_df.columns, "reply.data")


def _get_supported_timezones(spark: SparkSession) -> list[str]:
    """Return the IANA time zones that Spark supports; it raises an error on any other name."""
    zone_ids = getattr(spark._jvm, "java.time.ZoneId").getAvailableZoneIds()
    return sorted(zone_ids.toString().strip("[]").split(", "))

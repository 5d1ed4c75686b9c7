"""Queries that parse and join raw provider responses."""

from pyspark.sql import DataFrame, SparkSession

from airweft.operators import alignment, proximity, resampling
from airweft.operators.frames import union_all
from airweft.plans import backfill, feature_jobs, outlooks
from airweft.session import make_scratch_path, make_temp_path
from airweft.sources import conditions, history_csv, sensor_pages, stations
from airweft.sources.hourly_replies import (
    AIR_FEED,
    HOURLY_FEEDS,
    WEATHER_FEED,
    HourlyFeed,
)
from airweft.sources.landing import Landing
from airweft.sources.quality import report_issues


def decode_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per weather response and UTC hour. Invalid responses are logged and skipped."""
    return _decode_hourly_feed(Landing(spark, data_dir), WEATHER_FEED)


def decode_air_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per air quality response and UTC hour. Invalid ones are logged and skipped."""
    return _decode_hourly_feed(Landing(spark, data_dir), AIR_FEED)


def decode_pm25_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the PM2.5 sensors and their locations from the monitoring location pages."""
    pages = Landing(spark, data_dir).table("location_pages")
    report_issues(sensor_pages.find_invalid_pages(pages, "location_pages"))
    return sensor_pages.get_sensors_by_parameter(sensor_pages.decode_locations(pages))


def decode_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the measurement pages into readings within the backfill date range."""
    pages = Landing(spark, data_dir).table("measurement_pages")
    report_issues(sensor_pages.find_invalid_pages(pages, "measurement_pages"))
    return sensor_pages.decode_measurements(pages.distinct())


def decode_station_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per station response and pollutant; a failed response yields an error row."""
    return stations.decode_station_feeds(
        Landing(spark, data_dir).table("station_feeds").distinct()
    )


def decode_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the second provider's current weather and pollution per fetch, with the level name."""
    payloads = Landing(spark, data_dir).table("condition_payloads")
    return conditions.decode_conditions(payloads.distinct())


def unusable_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List hourly responses and pages that yield no rows, with the reason, for refetching."""
    landing = Landing(spark, data_dir)
    invalid_responses = [
        feed.unusable(landing.table(feed.table)) for feed in HOURLY_FEEDS
    ]
    invalid_pages = [
        sensor_pages.find_invalid_pages(landing.table(name), name)
        for name in sensor_pages.PAGE_TABLES
    ]
    return union_all([*invalid_responses, *invalid_pages])


def station_times_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station response's UTC timestamp and age, for detecting stale stations."""
    landing = Landing(spark, data_dir)
    feeds = landing.table("station_feeds").distinct()
    return stations.convert_station_times_to_utc(feeds, landing.table("sites"))


def read_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each site's preferred history CSV into typed UTC rows, regardless of its layout."""
    return history_csv.read_history_files(
        spark, write_history_files(Landing(spark, data_dir))
    )


def assemble_live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each hourly run's current row from its weather, air quality and station responses."""
    return feature_jobs.current_rows(Landing(spark, data_dir))


def align_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join archived weather and air quality by UTC hour, keeping hours found in only one source."""
    return backfill.archived_hours(Landing(spark, data_dir))


def provider_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's latest 72-hour forecast for each site."""
    landing = Landing(spark, data_dir)
    return alignment.provider_outlook(
        *(feed.newest_forecast(landing) for feed in HOURLY_FEEDS)
    )


def future_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast weather and particulates for the hours after each site's history ends."""
    return outlooks.forecast_covariates(Landing(spark, data_dir))


def locations_near_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's ten nearest monitoring locations within 25 km."""
    landing = Landing(spark, data_dir)
    locations = sensor_pages.decode_locations(landing.table("location_pages"))
    return proximity.locations_near_sites(landing.table("sites"), locations)


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each site's sensor readings to means on a continuous hourly grid."""
    return resampling.resample_hourly(Landing(spark, data_dir).table("sensor_readings"))


def attach_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly sensor means to the history, falling back to modeled PM2.5 where missing."""
    landing = Landing(spark, data_dir)
    means_df = resampling.hourly_means(landing.table("sensor_readings"))
    return resampling.attach_ground(landing.history("modeled_pm25"), means_df)


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill with the provider's AQI as the label."""
    return _run_backfill(spark, data_dir, "provider_aqi")


def backfill_ground_aqi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill with the AQI derived from measured PM2.5 as the label."""
    return _run_backfill(spark, data_dir, "ground_aqi")


def backfill_pm25_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill with measured PM2.5 as the label, including its change and lag columns."""
    return _run_backfill(spark, data_dir, "ground_pm25")


def write_history_files(landing: Landing) -> str:
    """Write the ``history_files`` rows as files in a new temp directory, and return its path."""
    output_dir = make_temp_path(landing.spark, "history-files")
    history_csv.land_history_files(landing.table("history_files"), output_dir)
    return output_dir


def _decode_hourly_feed(landing: Landing, feed: HourlyFeed) -> DataFrame:
    responses = landing.table(feed.table)
    report_issues(feed.unusable(responses))
    return feed.decode(responses.distinct())


def _run_backfill(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return backfill.run_backfill(
        spark, data_dir, make_scratch_path(spark, "backfill"), label
    ).history

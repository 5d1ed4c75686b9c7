"""Jobs that populate the feature table: the initial load from CSV and the hourly refresh."""

import logging

from pyspark.sql import DataFrame, SparkSession

from airweft.functions.times import floor_hour
from airweft.operators.alignment import RUN, assemble_current_rows
from airweft.operators.features import aqi_features
from airweft.operators.frames import with_expressions, keep_last, require_non_empty
from airweft.operators.profiling import coverage
from airweft.plans.workspace import Workspace
from airweft.schemas import KEY_COLUMNS
from airweft.session import run_concurrently, materialize
from airweft.sinks.feature_table import DEFAULT_VERSION, FeatureTable
from airweft.sinks.files import export_csv
from airweft.sources.history_csv import read_history_files
from airweft.sources.hourly_replies import HOURLY_FEEDS
from airweft.sources.landing import TABLE_SCHEMAS, Landing
from airweft.sources.stations import get_latest_station_pm25

log = logging.getLogger(__name__)


def require_labels(history_df: DataFrame) -> None:
    """Raise if no row has a non-null AQI, the only value a feature row requires."""
    require_non_empty(
        history_df.filter("aqi IS NOT NULL"),
        "No valid row remains: no hour has an AQI.",
    )


def load_feature_table(
    spark: SparkSession, input_dir: str, table_dir: str, version: int = DEFAULT_VERSION
) -> DataFrame:
    """Publish features from the history files in ``input_dir`` and return the table's rows."""
    history_df = read_history_files(spark, input_dir)
    require_labels(history_df)
    published_df = (
        FeatureTable(spark, table_dir).publish(aqi_features(history_df), version).read()
    )
    log.info(
        "Version %d holds %d rows from %s to %s",
        version,
        *coverage(published_df, []).first()
    )
    return published_df


def current_rows(landing: Landing, aqi_from_pm25: bool = True) -> DataFrame:
    """Build the current row for each hourly run in the landing zone. Station feeds are optional."""

    def with_run_hour(responses_df: DataFrame) -> DataFrame:
        return with_expressions(responses_df, run_hour=floor_hour("fetched_at"))

    weather_df, air_quality_df = (
        feed.decode_newest(with_run_hour(feed.replies(landing, "current")), by=RUN)
        for feed in HOURLY_FEEDS
    )
    if landing.has("station_feeds"):
        station_feeds_df = landing.table("station_feeds")
    else:
        station_feeds_df = landing.spark.createDataFrame(
            [], TABLE_SCHEMAS["station_feeds"]
        )
    stations_df = get_latest_station_pm25(with_run_hour(station_feeds_df), by=RUN)
    return assemble_current_rows(weather_df, air_quality_df, stations_df, aqi_from_pm25)


def refresh_history(workspace: Workspace) -> None:
    """Upsert each hourly run's current row, keeping the latest run per site and hour."""
    workspace.save_hours(
        keep_last(current_rows(workspace.landing), KEY_COLUMNS, "run_hour")
    )


def refresh_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    publish: bool = False,
    table_dir: str | None = None,
    version: int = DEFAULT_VERSION,
) -> DataFrame:
    """Merge the landing zone's hourly runs into the history, then recompute and return features.

    Writes the ``history`` (without gap filling) and the ``features`` CSV to ``output_dir``. The
    first run seeds the history from the landing zone history or the backfill, if available; later
    runs are incremental. With ``publish``, the features are upserted into the feature table, which
    defaults to ``feature_table`` in ``output_dir``. Rerunning recovers from a partial failure.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    refresh_history(workspace)
    features_df = materialize(aqi_features(workspace.saved_history.read_series()))
    require_labels(features_df)
    write_tasks = [lambda: export_csv(features_df, workspace.path("features"))]
    if publish:
        write_tasks.append(
            lambda: workspace.feature_table(table_dir).publish(features_df, version)
        )
    run_concurrently(spark, write_tasks)
    return features_df

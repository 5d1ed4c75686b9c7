"""Queries that run each streaming job to completion by replaying a landing table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from airweft.models.registry import load_models, save_models
from airweft.models.ridge import Ridge
from airweft.operators.features import aqi_features
from airweft.operators.labels import horizon_targets, split_chronological
from airweft.plans.training import fit_horizon_ridges
from airweft.schemas import KEY_COLUMNS
from airweft.session import make_scratch_path
from airweft.sinks.alert_log import AlertLog
from airweft.sinks.feature_table import FeatureTable
from airweft.sources.hourly_replies import WEATHER_FEED
from airweft.sources.landing import Landing
from airweft.streaming.features import start_feature_stream
from airweft.streaming.file_stream import FileStream, replay_as_stream
from airweft.streaming.forecasts import get_forecast_table, start_forecast_stream
from airweft.streaming.hourly_means import (
    get_hourly_means_table,
    start_hourly_means_stream,
)
from airweft.streaming.live_alerts import start_live_alert_stream
from airweft.streaming.reply_ingest import (
    get_decoded_hours_table,
    start_response_ingest_stream,
)
from airweft.streaming.sensor_features import SensorTables, start_sensor_feature_stream

_STEP_COLUMNS = ("site_id", "step", "ts", "horizon_hours")
_PUBLISHED_COLUMNS = (
    "predicted_aqi",
    "predicted_pm25",
    "category",
    "severity",
    "message",
)


def stream_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sensor readings, and return the hourly mean PM2.5 table."""
    stream, output_dir = _replay_table(Landing(spark, data_dir), "sensor_readings")
    start_hourly_means_stream(spark, stream, output_dir).awaitTermination()
    return (
        get_hourly_means_table(spark, output_dir)
        .read()
        .selectExpr(*KEY_COLUMNS, "n_readings", "ground_pm25")
    )


def stream_live_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all live rows, and return the alert log with one alert per row with unhealthy AQI."""
    stream, output_dir = _replay_table(Landing(spark, data_dir), "live_rows")
    start_live_alert_stream(spark, stream, output_dir).awaitTermination()
    return AlertLog(spark, output_dir).read()


def stream_air_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all air quality responses, and return the latest record for each hour."""
    stream, output_dir = _replay_table(Landing(spark, data_dir), "air_payloads")
    start_response_ingest_stream(spark, stream, output_dir).awaitTermination()
    return get_decoded_hours_table(spark, output_dir).read()


def stream_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all weather responses, and return the latest record for each hour."""
    stream, output_dir = _replay_table(Landing(spark, data_dir), WEATHER_FEED.table)
    start_response_ingest_stream(
        spark, stream, output_dir, WEATHER_FEED
    ).awaitTermination()
    return get_decoded_hours_table(spark, output_dir, WEATHER_FEED).read()


def stream_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all live rows into the stored history, and return the feature table."""
    landing = Landing(spark, data_dir)
    stream, output_dir = _replay_table(landing, "live_rows")
    start_feature_stream(spark, stream, output_dir, landing.series()).awaitTermination()
    return FeatureTable(spark, output_dir).version().read()


def stream_sensor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sensor readings and live rows into the history, and return the PM2.5 features."""
    landing = Landing(spark, data_dir)
    stream, output_dir = _replay_table(landing, "sensor_readings")
    live_dir = _replay_table(landing, "live_rows")[0].source_dir
    start_sensor_feature_stream(
        spark, stream, live_dir, output_dir, landing.series()
    ).awaitTermination()
    return SensorTables(spark, output_dir).features.read()


def stream_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all live rows into the history, and return each site's forecast and alerts."""
    landing = Landing(spark, data_dir)
    stream, output_dir = _replay_table(landing, "live_rows")
    registry_dir = landing.path("deployed_models")
    sites = landing.table("sites")
    query = start_forecast_stream(
        spark, stream, output_dir, registry_dir, sites, landing.series()
    )
    query.awaitTermination()
    return (
        get_forecast_table(spark, output_dir)
        .read()
        .select(*_STEP_COLUMNS, *_PUBLISHED_COLUMNS)
    )


def stream_model_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecasts after hot-swapping the registered models for new ridge models mid-stream."""
    landing = Landing(spark, data_dir)
    base_dir = make_scratch_path(spark, "handover")
    registry_dir = f"{base_dir}/registry"
    output_dir = f"{base_dir}/output"
    stream = FileStream(
        f"{base_dir}/source", f"{base_dir}/checkpoint", interval="200 milliseconds"
    )
    history = landing.series()
    sites = landing.table("sites")

    def write_source_batch(bucket: int) -> None:
        batch_df = landing.table("live_rows").filter(
            f"pmod(xxhash64(arrival_id), 2) = {bucket}"
        )
        batch_df.write.parquet(f"{stream.source_dir}/{bucket}")

    save_models(
        spark, load_models(spark, landing.path("deployed_models")), registry_dir
    )
    write_source_batch(0)
    query = start_forecast_stream(
        spark, stream, output_dir, registry_dir, sites, history
    )
    try:
        split_df = split_chronological(horizon_targets(aqi_features(history)))
        _, new_models = fit_horizon_ridges(split_df, Ridge(name="fresh_ridge"))
        query.processAllAvailable()
        save_models(spark, new_models, registry_dir)
        write_source_batch(1)
        # Wait twice: the first call may return on a trigger that listed the source before the write.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    forecast = get_forecast_table(spark, output_dir).read()
    return forecast.select(*_STEP_COLUMNS, "model_name", "raw_aqi", *_PUBLISHED_COLUMNS)


def _replay_table(landing: Landing, table: str) -> tuple[FileStream, str]:
    base_dir = make_scratch_path(landing.spark, "stream")
    return replay_as_stream(landing.table(table), base_dir), f"{base_dir}/output"

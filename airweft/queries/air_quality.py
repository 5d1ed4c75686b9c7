"""Queries for AQI values, categories, alerts and current air quality status."""

from pyspark.sql import DataFrame, SparkSession

from airweft.functions.aqi import mean_pm25_index
from airweft.functions.scalars import evaluate_once
from airweft.operators import status
from airweft.operators.cleaning import fill_history
from airweft.operators.frames import with_expressions
from airweft.operators.resampling import hourly_means
from airweft.plans.inference import live_status
from airweft.schemas import KEY_COLUMNS
from airweft.sources.landing import Landing


def pollutant_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly PM2.5 and PM10 sub-indices, and their maximum as the composite AQI."""
    concentrations = Landing(spark, data_dir).history("ground_pm25", "modeled_pm10")
    indices_df = status.with_pollutant_indices(concentrations)
    return indices_df.selectExpr(
        *KEY_COLUMNS, "pm25_index", "pm10_index", "composite_aqi"
    )


def aqi_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly AQI with its category and health guidance."""
    return status.categorize(Landing(spark, data_dir).history("aqi"))


def history_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert with severity and message for each historical hour with unhealthy AQI."""
    return status.alerts(Landing(spark, data_dir).history("aqi"))


def sensor_aqi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts based only on the AQI of the ground sensors' hourly means."""
    means_df = hourly_means(Landing(spark, data_dir).table("sensor_readings"))
    return status.alerts(
        with_expressions(means_df, aqi=evaluate_once(mean_pm25_index("ground_pm25")))
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's latest AQI with its category, alert severity, pollutants and weather."""
    return status.latest_snapshot(fill_history(Landing(spark, data_dir).tail()))


def trailing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's last 24 hours of AQI as trend line points."""
    return status.trend_points(Landing(spark, data_dir).stored_history())


def trend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's current AQI, category and trend statistics for the last 24 hours."""
    return status.trend_stats(Landing(spark, data_dir).stored_history())


def live_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's current AQI, PM2.5, category and alert after merging its latest live row."""
    return live_status(spark, data_dir)

"""Queries for data quality profiling and exploratory analysis."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from airweft.functions.scalars import text
from airweft.operators import evaluation, profiling
from airweft.operators.cleaning import conform_schema
from airweft.operators.frames import union_all
from airweft.queries.ingest import attach_ground
from airweft.schemas import KEY_COLUMNS
from airweft.sources.landing import Landing


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per site and measure."""
    return profiling.null_profile(Landing(spark, data_dir).series())


def site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of each site's history, live rows and sensor readings."""
    landing = Landing(spark, data_dir)
    table_names = ("hourly_history", "live_rows", "sensor_readings")
    return _union_profiles(
        {name: profiling.coverage(landing.table(name)) for name in table_names}
    )


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate history rows and sensor readings per site."""
    landing = Landing(spark, data_dir)
    # History rows that share a key are always exact duplicates; readings have no such key.
    keys_by_table = {"hourly_history": KEY_COLUMNS, "sensor_readings": None}
    return _union_profiles(
        {
            name: profiling.duplicate_counts(landing.table(name), key_cols)
            for name, key_cols in keys_by_table.items()
        }
    )


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles per site and measure."""
    return profiling.describe(Landing(spark, data_dir).series())


def reading_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with approximate quartiles for each site's raw sensor readings."""
    readings = conform_schema(
        Landing(spark, data_dir).table("sensor_readings"), ["ground_pm25"]
    )
    return profiling.describe_approx(readings, "ground_pm25")


def iqr_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per site and measure."""
    return profiling.iqr_profile(Landing(spark, data_dir).series())


def pooled_iqr_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and outlier counts per measure across all sites."""
    return profiling.pooled_iqr_approx(Landing(spark, data_dir).history())


def pm25_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of measured PM2.5 per site, with 60 equal-width bins."""
    return profiling.histogram(Landing(spark, data_dir).series(), "ground_pm25")


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean measured PM2.5 per site by hour of day and, separately, by month."""
    profile = profiling.seasonal_profile(
        Landing(spark, data_dir).series(), "ground_pm25"
    )
    return profile.withColumnRenamed("mean_value", "mean_pm25")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-site correlations between measured PM2.5, weather and modeled particulates."""
    return profiling.correlation_matrix(Landing(spark, data_dir).series())


def ground_vs_modeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate modeled PM2.5 as a proxy for ground sensor measurements, per site."""
    return evaluation.ground_vs_modeled(attach_ground(spark, data_dir))


def _union_profiles(profiles: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        profile.selectExpr(f"{text(name)} AS table_name", "*")
        for name, profile in profiles.items()
    )

"""Queries for feature tables, labels and train/test splits."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from airweft.errors import NoUsableRowsError
from airweft.functions.scalars import text
from airweft.models.registry import save_scaler
from airweft.models.scaling import Scaler
from airweft.operators import features, labels
from airweft.operators.frames import with_expressions, project, aggregate_by, union_all
from airweft.operators.merging import merge_rows
from airweft.plans import feature_jobs
from airweft.plans.selection import report_split
from airweft.plans.training import read_training_rows
from airweft.queries.ingest import write_history_files, read_history_files
from airweft.schemas import AQI_FEATURES, KEY_COLUMNS
from airweft.session import run_concurrently, materialize, make_scratch_path
from airweft.sinks.feature_table import FeatureTable
from airweft.sources.landing import Landing

_LABEL_COLUMNS = (*KEY_COLUMNS, "horizon_hours", "aqi", "target_ts", "target_aqi")
_SPLIT_COLUMNS = (*KEY_COLUMNS, "horizon_hours", "target_aqi", "is_test")


def aqi_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned table of 17 AQI model features. Raises if it would be empty."""
    landing = Landing(spark, data_dir)
    feature_jobs.require_labels(landing.stored_history())
    return features.aqi_features(landing.series())


def pm25_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of 13 PM2.5 model features: weather, cyclical time, lags and means."""
    return features.pm25_features(Landing(spark, data_dir).series())


def horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row with the AQI 24, 48 and 72 rows ahead, using only rows with a non-null AQI."""
    labelled_df = labels.horizon_targets(Landing(spark, data_dir).series())
    return labelled_df.selectExpr(*_LABEL_COLUMNS)


def clock_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``horizon_targets``, but by time offset, so gaps never shift a label past its horizon."""
    labelled_df = labels.clock_targets(Landing(spark, data_dir).stored_history())
    return labelled_df.selectExpr(*_LABEL_COLUMNS)


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random 20% of the labelled rows to the test set."""
    labelled_df = labels.horizon_targets(Landing(spark, data_dir).series())
    return labels.split_random(labelled_df).selectExpr(*_SPLIT_COLUMNS)


def split_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the last 15% of each site's labelled rows to the test set, and log a split summary."""
    labelled_df = labels.horizon_targets(Landing(spark, data_dir).series())
    split_df = materialize(
        labels.split_chronological(labelled_df).selectExpr(*_SPLIT_COLUMNS)
    )
    report_split(split_df)
    return split_df


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the 24-hour-horizon rows with a scaler fitted on the training set, and save it."""
    features_df = features.aqi_features(Landing(spark, data_dir).series())
    split_df = labels.split_chronological(labels.horizon_targets(features_df, [24]))
    df = materialize(
        split_df.selectExpr(*KEY_COLUMNS, "is_test", "target_aqi", *AQI_FEATURES)
    )
    try:
        scaler = Scaler.fit(df.filter("NOT is_test"), AQI_FEATURES)
    except NoUsableRowsError:
        return with_expressions(
            df.limit(0), **{name: f"double({name})" for name in AQI_FEATURES}
        )
    save_scaler(spark, scaler, make_scratch_path(spark, "scaler"))
    return scaler.transform(df)


def load_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new feature table from the sites' history CSV files, and return its rows."""
    csv_dir = write_history_files(Landing(spark, data_dir))
    return feature_jobs.load_feature_table(
        spark, csv_dir, make_scratch_path(spark, "feature-table")
    )


def hourly_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the hourly runs' current rows into the history, and publish the new features."""
    output_dir = make_scratch_path(spark, "hourly-refresh")
    return feature_jobs.refresh_features(spark, data_dir, output_dir, publish=True)


def upsert_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history's features, upsert them with live rows merged, and return the changes."""
    landing = Landing(spark, data_dir)
    table = FeatureTable(spark, make_scratch_path(spark, "feature-table"))
    initial_write = table.publish(features.aqi_features(landing.series())).last_write()
    return table.publish(_features_after_live_rows(landing)).read_changes(
        since=initial_write
    )


def read_feature_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise training input per site for an existing version, a missing one and a missing table.

    Version 1 contains the history's features, and version 2 the features after merging the live
    rows. The history CSV files are the fallback.
    """
    landing = Landing(spark, data_dir)
    table = FeatureTable(spark, make_scratch_path(spark, "feature-table"))
    read_csv_fallback = cache(lambda: read_history_files(spark, data_dir))
    run_concurrently(
        spark,
        [
            lambda: table.publish(features.aqi_features(landing.series()), 1),
            lambda: table.publish(_features_after_live_rows(landing), 2),
            read_csv_fallback,
        ],
    )

    def read_version(
        scenario: str, source_table: FeatureTable, version: int
    ) -> DataFrame:
        df, resolved_version = read_training_rows(
            source_table, version, read_csv_fallback
        )
        source_name = "csv" if resolved_version is None else f"v{resolved_version}"
        return project(
            df,
            *KEY_COLUMNS,
            "aqi",
            request=text(scenario),
            served_from=text(source_name),
        )

    scenario_dfs = [
        read_version("existing", table, 1),
        read_version("absent_version", table, 3),
        read_version(
            "absent_table", FeatureTable(spark, make_scratch_path(spark, "no-table")), 2
        ),
    ]
    return aggregate_by(
        union_all(scenario_dfs),
        ["request", "site_id", "served_from"],
        n_rows="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        mean_aqi="avg(aqi)",
    )


def _features_after_live_rows(landing: Landing) -> DataFrame:
    return features.aqi_features(
        merge_rows(landing.stored_history(), landing.live_rows())
    )

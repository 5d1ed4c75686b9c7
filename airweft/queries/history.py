"""Queries that merge, clean and export the hourly history."""

from pyspark.sql import DataFrame, SparkSession

from airweft.operators import cleaning, clock, merging
from airweft.operators.frames import require_non_empty
from airweft.plans import exports, imports
from airweft.plans.workspace import Workspace
from airweft.session import make_scratch_path
from airweft.sources.landing import Landing
from airweft.streaming.live_history import get_history_table


def merge_live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest live row for each hour into the history, and return the saved table."""
    landing = Landing(spark, data_dir)
    table = get_history_table(spark, make_scratch_path(spark, "merged-history"))
    table.upsert(merging.merge_rows(landing.stored_history(), landing.live_rows()))
    return table.read()


def patch_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each site's latest live row into the end of its history, unless the row is stale."""
    landing = Landing(spark, data_dir)
    return merging.patch_latest(
        landing.stored_history(), landing.live_rows()
    ).distinct()


def import_site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every site's CSV files into the stored history, and return the saved result."""
    workspace = Workspace(spark, data_dir, make_scratch_path(spark, "import"))
    return imports.upsert_csv_texts(workspace, workspace.landing.table("history_files"))


def fill_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing model inputs from adjacent hours, and ground PM2.5 from the modeled value."""
    return cleaning.fill_history(Landing(spark, data_dir).series())


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures in the history with the per-site median."""
    return cleaning.impute_median(Landing(spark, data_dir).series())


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with no missing measures for complete-case analysis. Raises if there are none."""
    landing = Landing(spark, data_dir)
    require_non_empty(
        cleaning.drop_incomplete(landing.stored_history()), "No hour has every measure."
    )
    return cleaning.drop_incomplete(landing.history())


def clock_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly AQI with lags of exactly 1, 24, 48 and 72 hours, regardless of gaps."""
    lag_offsets = {f"aqi_{hours}h_ago": hours for hours in (1, 24, 48, 72)}
    return clock.lookup_at_offsets(
        Landing(spark, data_dir).stored_history(), "aqi", lag_offsets
    )


def export_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history with site names as CSV, and return the rows read back from the export."""
    landing = Landing(spark, data_dir)
    output_dir = make_scratch_path(spark, "history-csv")
    return exports.export_history_csv(
        landing.series(), landing.table("sites"), output_dir
    )


def export_history_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as one JSON document per site and day, and summarise the written data."""
    output_dir = make_scratch_path(spark, "history-json")
    documents = exports.export_history_json(
        Landing(spark, data_dir).series(), output_dir
    )
    return exports.summarise_exported_days(documents)

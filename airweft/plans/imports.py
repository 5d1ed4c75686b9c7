"""Import single-site history files into the multi-site history table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airweft.operators.series import as_series
from airweft.plans.workspace import Workspace
from airweft.schemas import KEY_COLUMNS, MEASURE_COLUMNS
from airweft.session import run_concurrently, materialize
from airweft.sources.history_csv import (
    decode_lines,
    imported_file_issues,
    read_site_files,
)
from airweft.sources.quality import report_issues

# Column aliases found in older files, used only when the canonical name is absent.
LEGACY_COLUMN_NAMES = {"nitric_oxide": "no"}


def import_site_files(
    spark: SparkSession,
    files: Sequence[tuple[str, int]],
    output_dir: str,
    input_dir: str | None = None,
) -> DataFrame:
    """Import arbitrarily named CSV files from (path, site ID) pairs; later files take precedence."""
    workspace = Workspace(spark, input_dir or output_dir, output_dir)
    return upsert_csv_texts(workspace, read_site_files(spark, files))


def upsert_csv_texts(workspace: Workspace, files_df: DataFrame) -> DataFrame:
    """Upsert ``file_id, site_id, csv_text`` into the saved history and return the full history.

    For each site and hour, the last line of the highest ``file_id`` overwrites the entire row, with
    no gap filling. Dropped lines and files without rows are reported. The import is idempotent.
    A file may be split into several chunks, each with its own ``offset``.
    """
    lines_df = materialize(
        decode_lines(files_df.drop("file_name"), LEGACY_COLUMN_NAMES)
    )
    hourly_df = as_series(
        lines_df.filter("ts IS NOT NULL"), order="struct(file_id, line_number)"
    )
    run_concurrently(
        workspace.spark,
        [
            lambda: workspace.save_hours(
                hourly_df.selectExpr(*KEY_COLUMNS, *MEASURE_COLUMNS, "file_id")
            ),
            lambda: report_issues(imported_file_issues(lines_df)),
        ],
    )
    return workspace.saved_history.read()

"""An append-only alert log that deduplicates on write."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airweft import folders
from airweft.operators.frames import with_expressions
from airweft.schemas import KEY_SCHEMA
from airweft.session import checkpoint
from airweft.sinks.months import MONTH_PARTITION_COLUMN, month_partition_expr

ALERT_SCHEMA = f"""
    arrival_id BIGINT, {KEY_SCHEMA}, aqi DOUBLE, category STRING, severity STRING, message STRING
"""


@dataclass(frozen=True)
class AlertLog:
    """Month-partitioned Parquet in ``folder``. Files are immutable, so readers can tail the log."""

    spark: SparkSession
    folder: str

    def read(self, month_glob: str = "*") -> DataFrame:
        """Read the alerts in the month partitions that match ``month_glob``."""
        partition_paths = folders.glob_paths(
            self.spark, f"{self.folder}/{MONTH_PARTITION_COLUMN}={month_glob}"
        )
        return self.spark.read.load(
            partition_paths, "parquet", ALERT_SCHEMA, recursiveFileLookup=True
        )

    def append(self, alerts_df: DataFrame) -> None:
        """Append alerts that are not yet logged. Idempotent, so a failed call is safe to retry."""
        alerts_df = checkpoint(
            with_expressions(
                alerts_df.distinct(), **{MONTH_PARTITION_COLUMN: month_partition_expr()}
            )
        )
        months, min_id, max_id = alerts_df.selectExpr(
            f"collect_set(string({MONTH_PARTITION_COLUMN}))",
            "min(arrival_id)",
            "max(arrival_id)",
        ).first()
        if months:
            existing_df = self.read(f"{{{','.join(months)}}}")
            existing_df = existing_df.filter(
                f"arrival_id BETWEEN {min_id}L AND {max_id}L"
            )
            new_df = alerts_df.join(existing_df, "arrival_id", "left_anti").select(
                *existing_df.columns, MONTH_PARTITION_COLUMN
            )
            new_df.hint("rebalance", MONTH_PARTITION_COLUMN).write.parquet(
                self.folder, "append", MONTH_PARTITION_COLUMN
            )

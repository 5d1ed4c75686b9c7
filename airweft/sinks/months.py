"""Helpers for partitioning hourly tables by calendar month."""

from datetime import datetime

from pyspark.sql import DataFrame

MONTH_PARTITION_COLUMN = "year_month"


def month_partition_expr(ts: str = "ts") -> str:
    """Return a SQL expression for a timestamp's month partition value, such as 202403."""
    return f"(year({ts}) * 100 + month({ts}))"


def filter_time_range(
    df: DataFrame, start: datetime | None, end: datetime | None = None
) -> DataFrame:
    """Filter to rows from ``start`` to ``end`` inclusive, pruning month partitions if present."""
    for comparison, bound in ((">=", start), ("<=", end)):
        if bound is not None:
            bound_literal = f"TIMESTAMP_NTZ '{bound.isoformat()}'"
            df = df.filter(f"ts {comparison} {bound_literal}")
            if MONTH_PARTITION_COLUMN in df.columns:
                df = df.filter(
                    f"{MONTH_PARTITION_COLUMN} {comparison} {month_partition_expr(bound_literal)}"
                )
    return df

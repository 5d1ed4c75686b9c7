"""Incrementally aggregate each site's hourly mean PM2.5 from the stream of sensor readings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airweft import folders
from airweft.errors import AirweftError
from airweft.operators.frames import with_expressions, aggregate_by, union_all
from airweft.operators.resampling import hourly_totals
from airweft.schemas import KEY_COLUMNS, KEY_SCHEMA
from airweft.session import checkpoint
from airweft.sinks.keyed_table import KeyedTable
from airweft.streaming.file_stream import FileStream, BatchMergeFn
from airweft.streaming.scopes import build_hours_scope

HOURLY_MEANS_SCHEMA = f"""
    {KEY_SCHEMA}, n_readings BIGINT, ground_pm25 DOUBLE, pm25_total DOUBLE, last_batch BIGINT
"""


def get_hourly_means_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the hourly means table in ``table_dir``."""
    return KeyedTable(spark, table_dir, HOURLY_MEANS_SCHEMA, KEY_COLUMNS)


def add_readings(table: KeyedTable, readings: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch of readings into the hourly aggregates, however late the readings are.

    Each row stores the ID of the last batch applied to it, so replaying a batch is idempotent.
    """
    batch_totals_df = checkpoint(
        with_expressions(hourly_totals(readings), last_batch=f"{batch_id}L")
    )
    stored_totals_df = with_expressions(
        table.read(build_hours_scope(batch_totals_df)),
        absorbed=f"last_batch = {batch_id}",
    )
    merged_totals_df = aggregate_by(
        union_all([stored_totals_df, batch_totals_df]),
        KEY_COLUMNS,
        n_readings="sum(n_readings)",
        pm25_total="sum(pm25_total)",
        last_batch=f"{batch_id}L",
        absorbed="count_if(absorbed) > 0",
    )
    table.upsert(
        with_expressions(
            merged_totals_df.filter("NOT absorbed"),
            ground_pm25="pm25_total / n_readings",
        )
    )


def bind_to_checkpoint(
    table: KeyedTable, stream: FileStream, merge_fn: BatchMergeFn
) -> BatchMergeFn:
    """Wrap ``merge_fn`` to bind the means table to its first checkpoint and reject any other.

    Batch IDs are only meaningful within a single checkpoint.
    """
    spark = table.spark
    query_id_path = f"{table.folder}/_stream"
    if table.exists() and folders.read_text_file(
        spark, query_id_path
    ) != stream.identity(spark):
        raise AirweftError(
            f"{table.folder} belongs to another checkpoint; start it with that one."
        )

    def bind_and_merge(batch_df: DataFrame, batch_id: int) -> None:
        if not table.exists():
            folders.write_text_file(spark, query_id_path, stream.identity(spark))
        merge_fn(batch_df, batch_id)

    return bind_and_merge


def start_hourly_means_stream(
    spark: SparkSession, stream: FileStream, table_dir: str
) -> StreamingQuery:
    """Start a query that maintains the hourly means table in ``table_dir``."""
    table = get_hourly_means_table(spark, table_dir)
    readings_df = stream.read(spark, "sensor_readings").select(
        *KEY_COLUMNS, "ground_pm25"
    )
    return stream.start(
        readings_df, bind_to_checkpoint(table, stream, partial(add_readings, table))
    )

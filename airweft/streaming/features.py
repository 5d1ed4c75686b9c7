"""Incrementally update the feature table from the stream of live rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airweft.operators.features import aqi_features
from airweft.sinks.feature_table import DEFAULT_VERSION, FeatureTable
from airweft.sinks.keyed_table import KeyedTable
from airweft.streaming.file_stream import FileStream
from airweft.streaming.live_history import get_or_create_history_table, upsert_live_rows


def apply_live_rows(
    history_table: KeyedTable, feature_table: KeyedTable, batch_df: DataFrame
) -> None:
    """Upsert a micro-batch into the history and refresh the features of its sites.

    Only the affected time ranges are recomputed, and only changed rows are written, including
    deletes for hours whose AQI was corrected to null.
    """
    change = upsert_live_rows(history_table, batch_df)
    feature_table.replace(
        change.affected.trim(aqi_features(change.history)), change.affected
    )


def start_feature_stream(
    spark: SparkSession,
    stream: FileStream,
    table_dir: str,
    initial_history_df: DataFrame | None = None,
    version: int = DEFAULT_VERSION,
) -> StreamingQuery:
    """Start a query that maintains a feature table version and ``history`` in ``table_dir``."""
    history_table = get_or_create_history_table(
        spark, f"{table_dir}/history", initial_history_df
    )
    feature_table = FeatureTable(spark, table_dir).version(version)
    if not feature_table.exists():
        feature_table.upsert(aqi_features(history_table.read_series()))
    return stream.start(
        stream.read(spark, "live_rows"),
        lambda batch_df, _: apply_live_rows(history_table, feature_table, batch_df),
    )

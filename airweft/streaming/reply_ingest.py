"""Decode hourly responses as they arrive and upsert the latest version of each hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airweft.operators.frames import keep_last
from airweft.schemas import double_columns_ddl
from airweft.session import run_concurrently
from airweft.sinks.keyed_table import KeyedTable
from airweft.sources.hourly_replies import AIR_FEED, HourlyFeed
from airweft.sources.quality import report_issues
from airweft.streaming.file_stream import FileStream


def get_decoded_hours_table(
    spark: SparkSession, table_dir: str, feed: HourlyFeed = AIR_FEED
) -> KeyedTable:
    """Return the decoded hourly table. Each key keeps its highest ``payload_id`` across batches."""
    schema = f"""site_id BIGINT, request_kind STRING, ts TIMESTAMP_NTZ, payload_id BIGINT,
                 {double_columns_ddl(feed.arrays)}"""
    key_columns = ("site_id", "request_kind", "ts")
    return KeyedTable(spark, table_dir, schema, key_columns, precedence="payload_id")


def start_response_ingest_stream(
    spark: SparkSession, stream: FileStream, table_dir: str, feed: HourlyFeed = AIR_FEED
) -> StreamingQuery:
    """Start a query that maintains the table in ``table_dir``, logging and skipping invalid responses."""
    table = get_decoded_hours_table(spark, table_dir, feed)

    def ingest_batch(responses_df: DataFrame, _: int) -> None:
        hourly_df = keep_last(
            feed.decode(responses_df.drop("fetched_at")), table.key, "payload_id"
        )
        run_concurrently(
            spark,
            [
                lambda: table.upsert(hourly_df),
                lambda: report_issues(feed.unusable(responses_df)),
            ],
        )

    return stream.start(stream.read(spark, feed.table), ingest_batch)

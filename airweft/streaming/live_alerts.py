"""Log exactly one health alert for each live row that reports unhealthy air."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from airweft.operators.cleaning import conform_schema
from airweft.operators.status import alerts
from airweft.schemas import KEY_COLUMNS
from airweft.sinks.alert_log import AlertLog
from airweft.streaming.file_stream import FileStream


def start_live_alert_stream(
    spark: SparkSession, stream: FileStream, log_dir: str
) -> StreamingQuery:
    """Start a query that appends alerts to the log in ``log_dir``."""
    alert_log = AlertLog(spark, log_dir)
    live_df = conform_schema(
        stream.read(spark, "live_rows").select("arrival_id", *KEY_COLUMNS, "aqi"),
        ["aqi"],
    )
    return stream.start(alerts(live_df), lambda batch_df, _: alert_log.append(batch_df))

"""The landing zone: one Parquet table per input source, each with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airweft import folders
from airweft.operators.cleaning import conform_schema
from airweft.operators.clock import compact_history
from airweft.operators.series import as_series
from airweft.schemas import (
    HISTORY_SCHEMA,
    KEY_COLUMNS,
    LIVE_MEASURE_COLUMNS,
    MEASURE_COLUMNS,
    MODEL_SCHEMA,
    double_columns_ddl,
)

PAYLOAD_SCHEMA = """
    payload_id BIGINT, site_id BIGINT, request_kind STRING, fetched_at TIMESTAMP_NTZ, body STRING
"""

TABLE_SCHEMAS = {
    "sites": """
        site_id BIGINT, site_name STRING, region_name STRING, country_name STRING,
        latitude DOUBLE, longitude DOUBLE, time_zone STRING""",
    "hourly_history": HISTORY_SCHEMA,
    "live_rows": f"""
        arrival_id BIGINT, site_id BIGINT, ts TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ,
        {double_columns_ddl(LIVE_MEASURE_COLUMNS)}""",
    "history_files": "file_id BIGINT, site_id BIGINT, file_name STRING, csv_text STRING",
    "sensor_readings": """
        sensor_id BIGINT, site_id BIGINT, ts TIMESTAMP_NTZ, location_name STRING,
        ground_pm25 DOUBLE, received_at TIMESTAMP_NTZ""",
    "weather_payloads": PAYLOAD_SCHEMA,
    "air_payloads": PAYLOAD_SCHEMA,
    "location_pages": "page_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING",
    "measurement_pages": """
        page_id BIGINT, sensor_id BIGINT, page_number INT, fetched_at TIMESTAMP_NTZ, body STRING""",
    "station_feeds": "feed_id BIGINT, site_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING",
    "condition_payloads": """
        fetch_id BIGINT, site_id BIGINT, fetched_at TIMESTAMP_NTZ,
        weather_body STRING, pollution_body STRING""",
    "deployed_models": MODEL_SCHEMA,
}


@dataclass(frozen=True)
class Landing:
    """Reads the tables in ``folder``, each a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of the table."""
        return f"{self.folder}/{table_name}.parquet"

    def has(self, table_name: str) -> bool:
        """Return whether the table exists in the landing zone."""
        return folders.exists(self.spark, self.path(table_name))

    def table(self, table_name: str) -> DataFrame:
        """Read the raw table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def stored_history(self) -> DataFrame:
        """Read the hourly history with non-finite measures set to null, keeping duplicate rows."""
        return conform_schema(self.table("hourly_history"))

    def history(self, *measures: str) -> DataFrame:
        """Return one cleaned row per site and hour with the given measures (all by default)."""
        return (
            self.stored_history()
            .selectExpr(*KEY_COLUMNS, *(measures or MEASURE_COLUMNS))
            .distinct()
        )

    def series(self) -> DataFrame:
        """Return the rows of ``history``, partitioned for per-site time series operators."""
        return as_series(self.stored_history())

    def tail(self, hours: int = 0) -> DataFrame:
        """Return the minimal history needed for each site's last AQI and the preceding ``hours``."""
        return compact_history(self.stored_history(), hours)

    def live_rows(self) -> DataFrame:
        """Read rows received since the history was stored, with non-finite measures set to null."""
        return conform_schema(self.table("live_rows"), LIVE_MEASURE_COLUMNS)

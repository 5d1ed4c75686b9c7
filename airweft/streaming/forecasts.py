"""Refresh the forecast, alerts and report of each site updated by the stream of live rows."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airweft import folders
from airweft.models.model import Models
from airweft.models.registry import load_models, registry_version
from airweft.operators.clock import compact_history
from airweft.operators.forecasting import FORECAST_SCHEMA, forecast_with_sources
from airweft.operators.frames import project, aggregate_by, union_all
from airweft.operators.report import (
    REPORT_SCHEMA,
    RunTimes,
    build_reports,
    recent_hours,
)
from airweft.operators.status import with_alert
from airweft.schemas import FORECAST_HOURS
from airweft.session import checkpoint, run_concurrently
from airweft.sinks.keyed_table import KeyedTable
from airweft.sinks.site_documents import SiteDocumentStore
from airweft.streaming.file_stream import FileStream
from airweft.streaming.live_history import get_or_create_history_table, upsert_live_rows


def get_forecast_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of current hourly forecasts with alerts, model names and raw predictions."""
    alert_ddl = "severity STRING, message STRING"
    source_ddl = "model_name STRING, raw_aqi DOUBLE"
    schema = f"{FORECAST_SCHEMA}, {alert_ddl}, {source_ddl}"
    return KeyedTable(spark, f"{output_dir}/forecast", schema, ("site_id", "step"))


def get_report_store(spark: SparkSession, output_dir: str) -> SiteDocumentStore:
    """Return the store that holds each site's current report as a plain JSON document."""
    state_dir = f"{output_dir}/report_state"
    return SiteDocumentStore(spark, f"{output_dir}/reports", state_dir, REPORT_SCHEMA)


@dataclass
class ForecastPublisher:
    """Writes forecasts and reports to ``output_dir``; ``sites`` supplies location names."""

    history: KeyedTable
    output_dir: str
    registry_dir: str
    sites: DataFrame
    clock: Callable[[], datetime] = partial(datetime.now, timezone.utc)
    _models: Models = field(default_factory=dict, init=False)
    _version: str | None = field(default=None, init=False)

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert a micro-batch and publish its sites using the currently registered models."""
        change = upsert_live_rows(self.history, batch_df, margin_hours=24)
        if not self.adopt_new_models(change.sites):
            self._publish(change.history, change.sites)

    def adopt_new_models(self, changed_sites_df: DataFrame | None = None) -> bool:
        """Republish all sites if the registry version has changed, and return whether it has.

        The version is recorded only after publishing, so a failed rollout is retried.
        """
        spark = self.history.spark
        version_path = f"{self.output_dir}/published_models"
        version = registry_version(spark, self.registry_dir)
        if version != self._version:
            self._models, self._version = load_models(spark, self.registry_dir), version
        if folders.read_text_file(spark, version_path) == version:
            return False
        if self.history.last_write() == 1:
            # There are no row versions to deduplicate yet, so shuffle only each site's last day.
            self._publish(compact_history(self.history.read(), 24), changed_sites_df)
        else:
            self._publish(self.history.read_series(), changed_sites_df)
        folders.write_text_file(spark, version_path, version)
        return True

    def _publish(
        self, history_df: DataFrame, changed_sites_df: DataFrame | None
    ) -> None:
        """Replace the outputs of the sites in ``history_df``.

        Outputs are deleted for sites in ``changed_sites_df`` that no longer have any AQI value.
        """
        spark = self.history.spark
        models = self._models
        now = self.clock()
        recent_df = checkpoint(recent_hours(history_df))
        forecast_df = checkpoint(
            with_alert(forecast_with_sources(recent_df, models), "predicted_aqi")
        )
        run_times = RunTimes(
            now, now, folders.get_modification_time(spark, self.registry_dir)
        )
        reports_df = build_reports(
            recent_df, forecast_df, models, self.sites, run_times
        )
        deleted_sites_df, replaced_sites_df = None, recent_df.select("site_id")
        if changed_sites_df is not None:
            deleted_sites_df = checkpoint(
                changed_sites_df.join(recent_df, "site_id", "left_anti")
            )
            replaced_sites_df = replaced_sites_df.union(deleted_sites_df)
        # A new hour shifts every forecast step, so diffing against stored rows would save no writes.
        stale_keys_df = _find_stale_forecast_keys(replaced_sites_df, forecast_df)
        run_concurrently(
            spark,
            [
                lambda: get_report_store(spark, self.output_dir).update(
                    reports_df, deleted_sites_df
                ),
                lambda: get_forecast_table(spark, self.output_dir).upsert(
                    forecast_df, stale_keys_df
                ),
            ],
        )


def start_forecast_stream(
    spark: SparkSession,
    stream: FileStream,
    output_dir: str,
    registry_dir: str,
    sites_df: DataFrame,
    initial_history_df: DataFrame | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``history``, ``forecast`` and ``reports`` in ``output_dir``.

    Every micro-batch checks the registry. New models apply to all sites, even those without live rows.
    """
    history_table = get_or_create_history_table(
        spark, f"{output_dir}/history", initial_history_df
    )
    publisher = ForecastPublisher(history_table, output_dir, registry_dir, sites_df)
    publisher.adopt_new_models()
    return stream.start(
        stream.read(spark, "live_rows"), lambda batch_df, _: publisher.apply(batch_df)
    )


def _find_stale_forecast_keys(sites_df: DataFrame, forecast_df: DataFrame) -> DataFrame:
    """Return the keys that these sites' earlier forecasts may have had but ``forecast_df`` lacks."""
    steps_df = union_all([sites_df, forecast_df.select("site_id", "step")])
    missing_steps_expr = (
        f"array_except(sequence(1, {FORECAST_HOURS}), collect_list(step))"
    )
    return project(
        aggregate_by(steps_df, ["site_id"], steps=missing_steps_expr),
        "site_id",
        step="explode(steps)",
    )

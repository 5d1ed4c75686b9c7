"""Inference jobs that produce published reports and live views from the registered models."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airweft import folders
from airweft.errors import AirweftError, MissingInputError
from airweft.models.model import Models
from airweft.models.registry import load_models
from airweft.operators.clock import compact_history
from airweft.operators.features import aqi_features
from airweft.operators.forecasting import forecast_latest
from airweft.operators.merging import apply_patches, latest_patches
from airweft.operators.report import (
    REPORT_SCHEMA,
    RunTimes,
    build_reports,
    recent_hours,
)
from airweft.operators.series import fill_gaps
from airweft.operators.status import current_status, with_alert
from airweft.plans.workspace import Workspace
from airweft.schemas import HORIZONS
from airweft.session import checkpoint
from airweft.sinks.files import export_json, read_json

log = logging.getLogger(__name__)

LIVE_REPORT_SCHEMA = f"{REPORT_SCHEMA}, live_state STRING"


def publish_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_time: datetime,
    registry_dir: str | None = None,
) -> DataFrame:
    """Write 72-hour forecasts with explanations to ``reports`` and read them back.

    Overwrites ``reports`` in ``output_dir`` with one JSON Lines record per site. History and models
    are read from ``output_dir``, falling back to the landing zone; ``registry_dir`` overrides the
    model location.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    reports_df = _assemble_reports(
        workspace,
        workspace.history(),
        _models(workspace, registry_dir),
        registry_dir,
        run_time,
    )
    export_json(reports_df, workspace.path("reports"))
    return read_json(spark, workspace.path("reports"), REPORT_SCHEMA)


def live_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_time: datetime,
    registry_dir: str | None = None,
) -> DataFrame:
    """Like ``publish_reports``, but apply each site's latest live row and write ``live_reports``.

    ``live_state`` records whether that row was ``appended``, ``patched`` or ``ignored``, or is
    ``none`` if there was no live row. The saved history is not modified. If the history or models
    are missing, the most recently published reports are returned instead.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    try:
        history_df = workspace.history()
        models = _models(workspace, registry_dir)
        if not models:
            raise MissingInputError("No AQI model is registered.")
    except MissingInputError as error:
        report_dirs = folders.list_completed_folders(
            spark, workspace.path("{reports,live_reports}")
        )
        if not report_dirs:
            raise MissingInputError(
                f"{error} There are no earlier reports either."
            ) from error
        latest_dir = max(
            report_dirs,
            key=lambda folder: folders.get_modification_time(
                spark, f"{folder}/_SUCCESS"
            ),
        )
        log.warning("%s Delivering the reports in %s instead.", error, latest_dir)
        return read_json(spark, latest_dir, LIVE_REPORT_SCHEMA).fillna(
            "none", "live_state"
        )

    patches_df = latest_patches(history_df, workspace.landing.live_rows())
    reports_df = _assemble_reports(
        workspace,
        _patch_history(history_df, patches_df),
        models,
        registry_dir,
        run_time,
    )
    states_df = patches_df.selectExpr("site_id", "row_state AS live_state")
    reports_df = reports_df.join(states_df, "site_id", "left").fillna(
        "none", "live_state"
    )
    export_json(reports_df, workspace.path("live_reports"))
    return read_json(spark, workspace.path("live_reports"), LIVE_REPORT_SCHEMA)


def live_forecast(
    spark: SparkSession,
    input_dir: str,
    days: int = 3,
    registry_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return an hourly forecast with alerts for up to three ``days`` from each site's latest row.

    History and models are read from ``output_dir``, falling back to the landing zone.
    The live row is only applied to a view of the history; nothing is written.
    """
    if days < 1:
        raise AirweftError(f"A forecast needs at least one day, not {days}.")
    workspace = Workspace(spark, input_dir, output_dir or input_dir)
    models = _models(workspace, registry_dir, HORIZONS[:days])
    return with_alert(
        forecast_latest(aqi_features(_load_live_history(workspace)), models),
        "predicted_aqi",
    )


def live_status(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each site's current AQI, PM2.5, category and alert from ``live_forecast``'s input."""
    workspace = Workspace(spark, input_dir, output_dir or input_dir)
    return current_status(fill_gaps(_load_live_history(workspace), ["modeled_pm25"]))


def _models(
    workspace: Workspace, registry_dir: str | None, horizons: Sequence[int] = HORIZONS
) -> Models:
    return load_models(
        workspace.spark, registry_dir or workspace.models_path(), horizons
    )


def _assemble_reports(
    workspace: Workspace,
    history_df: DataFrame,
    models: Models,
    registry_dir: str | None,
    run_time: datetime,
) -> DataFrame:
    recent_df = checkpoint(recent_hours(compact_history(history_df, 24)))
    run_times = RunTimes(
        report=run_time,
        features=folders.get_modification_time(
            workspace.spark, workspace.history_path()
        ),
        training=folders.get_modification_time(
            workspace.spark, registry_dir or workspace.models_path()
        ),
    )
    forecast_df = forecast_latest(recent_df, models)
    return build_reports(
        recent_df, forecast_df, models, workspace.landing.table("sites"), run_times
    )


def _patch_history(history_df: DataFrame, patches_df: DataFrame) -> DataFrame:
    return apply_patches(history_df, patches_df).drop("row_state")


def _load_live_history(workspace: Workspace) -> DataFrame:
    history_df = workspace.history()
    return compact_history(
        _patch_history(
            history_df, latest_patches(history_df, workspace.landing.live_rows())
        )
    )

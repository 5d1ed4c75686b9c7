"""Bootstrap trained models, forecasts and reports from raw API responses in the landing zone."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from airweft.models.registry import load_models, save_models
from airweft.models.training_set import Learner
from airweft.operators.features import aqi_features
from airweft.operators.forecasting import forecast_with_sources
from airweft.operators.frames import with_expressions
from airweft.plans.backfill import run_backfill
from airweft.plans.inference import publish_reports
from airweft.plans.training import CANDIDATES, run_training
from airweft.plans.workspace import Workspace


def run_cold_start(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_time: datetime,
    split: str = "chronological",
    refit: bool = True,
    learners: Sequence[Learner] = CANDIDATES,
) -> DataFrame:
    """Initialize an empty ``output_dir`` with everything the recurring jobs depend on.

    Writes the backfilled ``history``, the ``feature_table``, each candidate's ``metrics``, the
    ``registry`` of best models and the ``reports``. Any history in the landing zone is ignored.
    Returns the first forecast, with each site's ``latest_aqi`` and the ``n_rows`` and error metrics
    of each horizon's model.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    backfill_df = run_backfill(spark, input_dir, output_dir).history
    workspace.saved_history.upsert(
        with_expressions(backfill_df, file_id="bigint(NULL)")
    )
    feature_table = workspace.feature_table().publish(
        aqi_features(workspace.saved_history.read_series())
    )

    selection = run_training(
        spark, input_dir, output_dir, split=split, refit=refit, learners=learners
    )
    save_models(spark, selection.winners, workspace.path("registry"))
    publish_reports(spark, input_dir, output_dir, run_time)
    forecast_df = forecast_with_sources(
        feature_table.read(), load_models(spark, workspace.path("registry"))
    )
    best_models_df = selection.metrics.filter("is_best")
    metrics_df = best_models_df.select("horizon_hours", "n_rows", "rmse", "r2")
    return forecast_df.join(broadcast(metrics_df), "horizon_hours")

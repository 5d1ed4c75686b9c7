"""Forecast queries using registered models or models trained on demand."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from airweft.models.model import Models
from airweft.models.registry import load_models
from airweft.operators import evaluation, forecasting, horizons
from airweft.operators.alignment import provider_outlook
from airweft.operators.clock import latest_rows
from airweft.operators.explanation import ordered_drivers
from airweft.operators.features import aqi_features
from airweft.operators.frames import with_expressions, aggregate_by, union_all
from airweft.operators.report import forecast_cards, report_overview
from airweft.plans import feature_jobs, inference, outlooks
from airweft.plans.cold_start import run_cold_start
from airweft.plans.workspace import Workspace
from airweft.schemas import KEY_COLUMNS, KEY_SCHEMA, PM25_HORIZON
from airweft.session import checkpoint, run_concurrently, make_scratch_path
from airweft.sources.hourly_replies import AIR_FEED, HOURLY_FEEDS
from airweft.sources.landing import Landing


def load_features_and_models(
    spark: SparkSession, data_dir: str, last_hours: int | None = None
) -> tuple[DataFrame, Models]:
    """Return AQI features and deployed models. With ``last_hours``, read only the history's tail."""
    landing = Landing(spark, data_dir)
    history, models = run_concurrently(
        spark,
        [
            lambda: (
                landing.series() if last_hours is None else landing.tail(last_hours)
            ),
            lambda: load_models(spark, landing.path("deployed_models")),
        ],
    )
    return aqi_features(history), models


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered AQI model's raw prediction for every cleaned site-hour."""
    return horizons.score(*load_features_and_models(spark, data_dir))


def forecast_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 72 hours from each site's latest feature row, with one constant value per day."""
    return forecasting.forecast_latest(
        *load_features_and_models(spark, data_dir, last_hours=0)
    )


def forecast_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 72 hours per site, predicting each hour from the row one horizon earlier."""
    return forecasting.forecast_aligned(
        *load_features_and_models(spark, data_dir, last_hours=24)
    )


def forecast_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hourly forecast to mean, max and min AQI per site and date."""
    return forecasting.daily_summary(forecast_aligned(spark, data_dir))


def forecast_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's 24, 48 and 72-hour forecasts with model error and contributing features."""
    features, models = load_features_and_models(spark, data_dir, last_hours=0)
    latest_df = checkpoint(latest_rows(features))
    daily_df = forecasting.checkpoints(
        forecasting.forecast_latest(latest_df, models),
        ordered_drivers(latest_df, models),
        models,
    )
    return with_expressions(daily_df, drivers="array_join(drivers.display_name, '|')")


def forecast_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly PM2.5 with the registered model, feeding predictions back as lag features."""
    landing = Landing(spark, data_dir)
    models = load_models(spark, landing.path("deployed_models"), [PM25_HORIZON])
    if not models:
        schema = (
            f"{KEY_SCHEMA}, predicted_pm25 DOUBLE, predicted_aqi INT, category STRING"
        )
        return spark.createDataFrame([], schema)
    forecast = forecasting.forecast_recursive(
        outlooks.forecast_covariates(landing),
        landing.stored_history(),
        models[PM25_HORIZON],
    )
    return forecast.selectExpr(
        *KEY_COLUMNS, "predicted_pm25", "predicted_aqi", "category"
    )


def forecast_vs_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each site's AQI forecast with the provider's forecast for the same hours."""
    landing = Landing(spark, data_dir)
    weather_df, air_df = (
        feed.only("aqi").newest_forecast(landing) for feed in HOURLY_FEEDS
    )
    provider_df = provider_outlook(weather_df, air_df)
    return forecasting.join_provider_forecast(
        forecast_latest(spark, data_dir), provider_df
    )


def provider_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the provider's past AQI forecasts by site and lead time in days, as a baseline."""
    landing = Landing(spark, data_dir)
    provider_df = AIR_FEED.only("aqi").decode(
        AIR_FEED.replies(landing, "forecast").distinct()
    )
    return evaluation.provider_accuracy(provider_df, landing.history("aqi"))


def live_forecast_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a three-day forecast with alerts after merging each site's latest live row."""
    return inference.live_forecast(spark, data_dir, days=3)


def publish_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one nested JSON report per site, and return key metrics from the written reports."""
    output_dir = make_scratch_path(spark, "inference")
    reports = inference.publish_reports(
        spark, data_dir, output_dir, datetime.now(timezone.utc)
    )
    return report_overview(reports)


def live_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the history, write reports using each site's latest live row, and summarise them."""
    workspace = Workspace(spark, data_dir, make_scratch_path(spark, "live-report"))
    feature_jobs.refresh_history(workspace)
    reports = inference.live_reports(
        spark, data_dir, workspace.output_dir, datetime.now(timezone.utc)
    )
    return report_overview(reports, live=True)


def backfill_train_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cold start from raw API responses: backfill, train, register, report and forecast."""
    output_dir = make_scratch_path(spark, "cold-start")
    now = datetime.now(timezone.utc)
    forecast = run_cold_start(
        spark, data_dir, output_dir, now, split="random", refit=False
    )
    model_cols = ("n_rows", "model_name", "rmse", "r2")
    prediction_cols = ("raw_aqi", "predicted_aqi", "predicted_pm25", "category")
    return forecast.select(
        "site_id",
        "step",
        "ts",
        "horizon_hours",
        "latest_aqi",
        *model_cols,
        *prediction_cols,
    )


def dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports, and format three dashboard forecast cards per site."""
    output_dir = make_scratch_path(spark, "inference")
    reports = inference.publish_reports(
        spark, data_dir, output_dir, datetime.now(timezone.utc)
    )
    return forecast_cards(reports)


def train_and_forecast_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly with the better of a random forest and a ridge model, reporting both RMSEs."""
    output_dir = make_scratch_path(spark, "aligned-outlook")
    result = outlooks.run_aligned_outlook(
        spark, data_dir, output_dir, datetime.now(timezone.utc)
    )
    horizon_metrics = aggregate_by(
        result.metrics,
        ["horizon_hours"],
        forest_rmse="max(rmse) FILTER (WHERE model_name = 'random_forest')",
        ridge_rmse="max(rmse) FILTER (WHERE model_name = 'ridge_regression')",
        model_name="min_by(model_name, rmse_rank)",
    )
    joined_df = result.forecast.join(broadcast(horizon_metrics), "horizon_hours")
    return joined_df.selectExpr(
        *result.forecast.columns, "model_name", "forest_rmse", "ridge_rmse"
    )


def train_and_forecast_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and forecast hourly PM2.5 with the provider's forecast as covariates."""
    output_dir = make_scratch_path(spark, "recursive-outlook")
    return outlooks.run_recursive_outlook(spark, data_dir, output_dir)


def full_forest_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an unpruned forest; return its in-sample PM2.5 and its recursive forecast."""
    output_dir = make_scratch_path(spark, "full-forest")
    scored_df = outlooks.train_full_forest(spark, data_dir, output_dir)
    forecast = outlooks.forecast_with_full_forest(spark, data_dir, output_dir)
    combined_df = union_all(
        [
            with_expressions(scored_df, is_forecast="false"),
            with_expressions(forecast, is_forecast="true"),
        ]
    )
    return combined_df.select(
        *KEY_COLUMNS,
        "is_forecast",
        *scored_df.drop(*KEY_COLUMNS).columns,
        "predicted_aqi",
    )


def train_and_forecast_mean_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and forecast 72 hours of PM2.5 with covariates fixed at site means."""
    output_dir = make_scratch_path(spark, "mean-outlook")
    result = outlooks.run_mean_covariate_outlook(spark, data_dir, output_dir)
    return result.forecast.withColumn("test_r2", result.metrics.select("r2").scalar())

"""Queries that train, compare and backtest models."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from airweft.errors import NoUsableRowsError
from airweft.functions.scalars import struct, text
from airweft.models.best_first import LeafwiseBoosting, RegularisedBoosting
from airweft.models.boosting import Boosting
from airweft.models.forest import Forest
from airweft.models.network import Network
from airweft.models.registry import load_models, save_models
from airweft.models.training_set import TrainingSet
from airweft.operators.evaluation import with_residuals
from airweft.operators.features import aqi_features, pm25_features
from airweft.operators.frames import project, explode_structs
from airweft.operators.horizons import predict_for_row_horizon
from airweft.operators.labels import horizon_targets, split_chronological, split_random
from airweft.plans import backtests, studies, training
from airweft.queries.forecasting import load_features_and_models
from airweft.schemas import (
    AQI_FEATURES,
    KEY_COLUMNS,
    PM25_FEATURES,
    PM25_HORIZON,
    double_columns_ddl,
)
from airweft.session import materialize, make_scratch_path
from airweft.sources.landing import Landing

_METRIC_COLUMNS = ("n_test", "mae", "rmse", "r2")


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one ridge regression per horizon across all sites, and return the parameters."""
    fitted_df, models = training.fit_horizon_ridges(_split_by_time(spark, data_dir))
    save_models(spark, models, make_scratch_path(spark, "ridge-models"))
    feature_structs = [
        struct(
            feature=text(name),
            center=f"centers[{i}]",
            spread=f"spreads[{i}]",
            coefficient=f"coefficients[{i}]",
        )
        for i, name in enumerate(AQI_FEATURES)
    ]
    intercept_struct = struct(
        feature="'intercept'", center="NULL", spread="NULL", coefficient="intercept"
    )
    params_df = explode_structs(
        fitted_df, ["horizon_hours", "n_train"], [*feature_structs, intercept_struct]
    )
    return params_df.select(
        "horizon_hours", "feature", "center", "spread", "coefficient", "n_train"
    )


def fit_ridge_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate ridge model for each site and horizon, and return the test metrics."""
    model_dir = make_scratch_path(spark, "site-models")
    metrics_df = training.evaluate_site_ridges(
        _split_by_time(spark, data_dir), model_dir
    )
    return metrics_df.selectExpr(
        "site_id", "horizon_hours", "n_train", *_METRIC_COLUMNS
    )


def ridge_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge models' residuals on the test set, with the range for plotting them."""
    split_df = _split_by_time(spark, data_dir)
    _, models = training.fit_horizon_ridges(split_df)
    predictions_df = split_df.filter("is_test").withColumn(
        "predicted", predict_for_row_horizon(models)
    )
    scored_df = predictions_df.selectExpr(
        *KEY_COLUMNS, "horizon_hours", "target_aqi AS actual", "predicted"
    )
    return with_residuals(
        materialize(scored_df.filter("predicted IS NOT NULL")), "horizon_hours"
    )


def backtest_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the registered models against a newly fitted ridge model and a last-value baseline."""
    registered_models = load_models(
        spark, Landing(spark, data_dir).path("deployed_models")
    )
    ranked_df = training.backtest(_split_by_time(spark, data_dir), registered_models)
    return ranked_df.withColumnRenamed("model_name", "candidate")


def backtest_daily_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily error metrics for ridge models retrained on the labels available by each day."""
    return backtests.backtest_retraining(
        aqi_features(Landing(spark, data_dir).series())
    )


def backtest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registered models' alert hits, misses and false alarms per site and horizon."""
    features_df, models = load_features_and_models(spark, data_dir)
    return backtests.backtest_alerts(
        features_df, Landing(spark, data_dir).history("aqi"), models
    )


def backtest_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the registered recursive PM2.5 forecast by site and lead time, up to 72 hours."""
    landing = Landing(spark, data_dir)
    models = load_models(spark, landing.path("deployed_models"), [PM25_HORIZON])
    if not models:
        metrics_ddl = double_columns_ddl(
            ["mean_error", "mae", "rmse", "last_value_rmse"]
        )
        schema = f"site_id BIGINT, lead_hours INT, n_pairs BIGINT, {metrics_ddl}"
        return spark.createDataFrame([], schema)
    return backtests.backtest_recursive(landing.stored_history(), models[PM25_HORIZON])


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and return day-ahead AQI predictions for each site's held-out hours."""
    features_df = aqi_features(Landing(spark, data_dir).series())
    return training.predict_held_out(
        features_df, Forest(), make_scratch_path(spark, "forest")
    )


def fit_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees and return day-ahead AQI predictions for each site's held-out hours."""
    features_df = aqi_features(Landing(spark, data_dir).series())
    return training.predict_held_out(
        features_df, Boosting(), make_scratch_path(spark, "boosted")
    )


def fit_regularised_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save L2-regularised boosted trees for day-ahead AQI, and return their nodes."""
    features_df = aqi_features(Landing(spark, data_dir).series())
    model_dir = make_scratch_path(spark, "regularised")
    return training.fit_and_list_trees(
        features_df, RegularisedBoosting(), model_dir
    ).drop("split_order")


def fit_leafwise_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save leaf-wise boosted trees for day-ahead AQI, and return their nodes."""
    features_df = aqi_features(Landing(spark, data_dir).series())
    model_dir = make_scratch_path(spark, "leafwise")
    return training.fit_and_list_trees(features_df, LeafwiseBoosting(), model_dir)


def fit_pm25_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small neural network on a random 80/20 split; predict PM2.5 for every complete hour."""
    split_df = materialize(
        split_random(pm25_features(Landing(spark, data_dir).series()))
    )
    output_columns = (*KEY_COLUMNS, "ground_pm25", "is_test")
    try:
        training_set = TrainingSet.of(
            split_df.filter("NOT is_test"), PM25_FEATURES, "ground_pm25"
        )
    except NoUsableRowsError:
        return project(split_df.limit(0), *output_columns, prediction="double(NULL)")
    return split_df.select(
        *output_columns, Network().fit(training_set).prediction().alias("prediction")
    )


def train_horizon_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily training on a random split, register the best models and return all metrics."""
    output_dir = make_scratch_path(spark, "training")
    selection = training.run_training(
        spark, data_dir, output_dir, register=True, split="random", refit=False
    )
    return selection.metrics.select(
        "horizon_hours", "model_name", "n_rows", *_METRIC_COLUMNS, "is_best"
    )


def train_all_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train five candidates and score every labelled hour with each and the registered best model."""
    output_dir = make_scratch_path(spark, "all-candidates")
    selection = training.run_training(
        spark,
        data_dir,
        output_dir,
        register=True,
        split="random",
        refit=False,
        learners=training.ALL_CANDIDATES,
        # maxIter only applies if collinear features rule out the closed-form solution.
        regressors={
            "supplied": LinearRegression(solver="normal", maxIter=1000, tol=1e-14)
        },
        scale_all_rows=True,
    )
    return selection.predictions(load_models(spark, f"{output_dir}/registry"))


def compare_pm25_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank a random forest, a ridge regression and a neural network as predictors of PM2.5."""
    study = studies.compare_pm25_models(
        spark, data_dir, make_scratch_path(spark, "pm25-study")
    )
    return study.metrics.selectExpr(
        "model_name", "n_rows", *_METRIC_COLUMNS, "rmse_rank", "is_best"
    )


def boosted_pm25_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the built-in feature importance of boosted trees fitted to measured PM2.5."""
    return studies.rank_pm25_features(spark, data_dir)


def compare_pm25_boosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regularised and leaf-wise boosting for PM2.5 by error and per-feature split count."""
    study_df = studies.compare_pm25_boosters(
        spark, data_dir, make_scratch_path(spark, "booster-study")
    )
    importance_columns = ("feature", "split_count", "importance_rank")
    size_columns = ("n_rows", "n_test", "max_leaves", "max_depth")
    return study_df.select(
        "model_name", *importance_columns, *size_columns, "mae", "rmse", "mape", "r2"
    )


def _split_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_chronological(
        horizon_targets(aqi_features(Landing(spark, data_dir).series()))
    )

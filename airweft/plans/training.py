"""AQI model training: the daily job, single-model fits and backtesting of registered models."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from airweft.errors import MissingInputError, NoUsableRowsError
from airweft.functions.scalars import array, double, text
from airweft.models.best_first import LeafwiseBoosting, RegularisedBoosting
from airweft.models.boosting import Boosting
from airweft.models.forest import Forest
from airweft.models.mllib import MLlibRegressor
from airweft.models.model import Forecaster, Model
from airweft.models.registry import load_models, save_models
from airweft.models.ridge import Ridge, joined_prediction
from airweft.models.scaling import Scaler
from airweft.models.training_set import Learner, TrainingSet
from airweft.models.tree_listing import LISTING_SCHEMA, list_nodes
from airweft.operators.evaluation import (
    leaderboard,
    regression_metrics,
    unpivot_predictions,
)
from airweft.operators.features import aqi_features
from airweft.operators.frames import with_expressions, project
from airweft.operators.horizons import predict_for_row_horizon
from airweft.operators.labels import horizon_targets, split_chronological, split_random
from airweft.operators.series import as_series, join_per_site
from airweft.plans.selection import Selection, select_models
from airweft.plans.workspace import Workspace
from airweft.schemas import AQI_FEATURES, HORIZONS, KEY_COLUMNS
from airweft.session import checkpoint, materialize
from airweft.sinks.feature_table import DEFAULT_VERSION, FeatureTable
from airweft.sinks.files import export_json, create_overwrite_writer

log = logging.getLogger(__name__)

# Candidate learners for the daily job. Ties are broken by list order.
CANDIDATES = (Forest(), Ridge(), Boosting())
# Extended candidate set. Its two boosting learners need several passes per tree.
ALL_CANDIDATES = (Forest(), Ridge(), RegularisedBoosting(), LeafwiseBoosting())
SPLITS = {"random": split_random, "chronological": split_chronological}


def read_training_rows(
    table: FeatureTable, version: int, fallback: Callable[[], DataFrame]
) -> tuple[DataFrame, int | None]:
    """Read the requested feature table version, or the latest if it does not exist.

    Returns the rows and the resolved version. If the table is missing or the resolved version is
    empty, the rows come from ``fallback`` and the version is ``None``.
    """
    resolved_version = table.resolve(version)
    if resolved_version is not None:
        df = table.version(resolved_version).read()
        if not df.isEmpty():
            return df, resolved_version
    try:
        return fallback(), None
    except MissingInputError as error:
        raise MissingInputError(
            f"There is neither a feature table nor a history. {error}"
        ) from error


def run_training(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    register: bool = False,
    registry_dir: str | None = None,
    table_dir: str | None = None,
    version: int = DEFAULT_VERSION,
    split: str = "chronological",
    refit: bool = True,
    learners: Sequence[Learner] = CANDIDATES,
    regressors: Mapping[str, Estimator] | None = None,
    scale_all_rows: bool = False,
) -> Selection:
    """Select the best model per horizon, training on the feature table or, failing that, the history.

    Writes the selected models to ``models`` and all candidates' metrics to ``metrics`` under
    ``output_dir``. With ``register``, the selected models also replace those in the registry; a
    registration failure is logged and the saved models are kept. The feature table and registry
    default to ``feature_table`` and ``registry`` under ``output_dir``.

    Custom MLlib ``regressors`` are evaluated under their given names, after the ``learners``.
    A ``random`` split leaks adjacent hours between train and test, so its metrics are optimistic.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    features, resolved_version = read_training_rows(
        workspace.feature_table(table_dir),
        version,
        lambda: aqi_features(as_series(workspace.history())),
    )
    log.info(
        "Training on %s",
        (
            "the history"
            if resolved_version is None
            else f"feature version {resolved_version}"
        ),
    )
    custom_learners = [
        MLlibRegressor(estimator, name)
        for name, estimator in (regressors or {}).items()
    ]
    split_df = SPLITS[split](horizon_targets(features))
    selection = select_models(
        split_df, [*learners, *custom_learners], refit, scale_all_rows=scale_all_rows
    )
    save_models(spark, selection.winners, workspace.path("models"))
    export_json(selection.metrics, workspace.path("metrics"))
    if register:
        try:
            save_models(
                spark, selection.winners, registry_dir or workspace.path("registry")
            )
        except Exception:
            log.exception(
                "Registering failed; the models remain in %s/models", output_dir
            )
    return selection


def predict_held_out(
    features: DataFrame, learner: Learner, model_dir: str, hours: int = 24
) -> DataFrame:
    """Fit a learner on a per-site chronological split, save the model and score the test set.

    If there are no training rows, no model is saved and the result is empty.
    """
    model, test_df = _fit_chronological_split(features, learner, model_dir, hours)
    if model is None:
        return project(
            test_df.limit(0), *KEY_COLUMNS, "target_aqi", prediction="double(NULL)"
        )
    return model.with_prediction(test_df, "prediction").select(
        *KEY_COLUMNS, "target_aqi", "prediction"
    )


def fit_and_list_trees(
    features: DataFrame, learner: LeafwiseBoosting, model_dir: str, hours: int = 24
) -> DataFrame:
    """Fit a depth-limited booster on a per-site chronological split, save it and list its nodes.

    Features are not scaled, so thresholds are in the original units. Every row also includes the
    model's ``test_rmse``. If there are no training rows, no model is saved and the result is empty.
    """
    spark = features.sparkSession
    identity_scaler = Scaler.identity(AQI_FEATURES)
    model, test_df = _fit_chronological_split(
        features, learner, model_dir, hours, identity_scaler
    )
    if model is None:
        return spark.createDataFrame([], f"{LISTING_SCHEMA}, test_rmse DOUBLE")
    scored_df = with_expressions(
        model.with_prediction(test_df, "predicted"), actual="target_aqi"
    )
    rmse = regression_metrics(scored_df, by=()).first().rmse
    return with_expressions(
        list_nodes(spark, model, learner.max_depth), test_rmse=double(rmse)
    )


def fit_horizon_ridges(
    split: DataFrame, ridge: Ridge = Ridge()
) -> tuple[DataFrame, dict[int, Model]]:
    """Fit one ridge model per horizon across all sites; return them as a DataFrame and a dict."""
    models_df = checkpoint(
        ridge.fit_groups(
            split.filter("NOT is_test"), ["horizon_hours"], AQI_FEATURES, "target_aqi"
        )
    )
    return models_df, ridge.by_horizon(models_df, AQI_FEATURES)


def evaluate_site_ridges(
    split: DataFrame, model_dir: str, ridge: Ridge = Ridge()
) -> DataFrame:
    """Fit one ridge model per site and horizon, and return their test metrics.

    The number of models grows with the data, so they are saved as a table and joined rather than
    collected to the driver.
    """
    group_cols = ["site_id", "horizon_hours"]
    models_df = with_expressions(
        ridge.fit_groups(
            split.filter("NOT is_test"), group_cols, AQI_FEATURES, "target_aqi"
        ),
        features=array(map(text, AQI_FEATURES)),
    )
    create_overwrite_writer(models_df, model_dir).parquet(model_dir)
    saved_df = split.sparkSession.read.schema(models_df.schema).parquet(model_dir)
    values_per_site = len(HORIZONS) * (3 * len(AQI_FEATURES) + 3)
    scored_df = project(
        join_per_site(
            split.filter("is_test"),
            saved_df.drop("features"),
            values_per_site,
            on=group_cols,
        ),
        *group_cols,
        "n_train",
        actual="target_aqi",
        predicted=joined_prediction(AQI_FEATURES),
    )
    return regression_metrics(scored_df, [*group_cols, "n_train"])


def backtest(split: DataFrame, registered_models: dict[int, Model]) -> DataFrame:
    """Rank the registered model, a newly fitted ridge model and a last-value baseline per horizon."""
    _, ridge_models = fit_horizon_ridges(split)
    candidates = {
        "deployed": predict_for_row_horizon(registered_models),
        "fresh_ridge": predict_for_row_horizon(ridge_models),
        "last_value": split.aqi,
    }
    scored_df = unpivot_predictions(
        split.filter("is_test"), "target_aqi", candidates, ["horizon_hours"]
    )
    clamped_df = with_expressions(
        scored_df.filter("predicted IS NOT NULL"), predicted="greatest(predicted, 0D)"
    )
    metrics = regression_metrics(clamped_df, ["horizon_hours", "model_name"])
    return leaderboard(metrics, list(candidates))


def _fit_chronological_split(
    features: DataFrame,
    learner: Learner,
    model_dir: str,
    hours: int,
    scaler: Scaler | None = None,
) -> tuple[Forecaster | None, DataFrame]:
    """Fit and save a model, then return it, reloaded from ``model_dir``, with the test set.

    The model is ``None`` if there are no usable training rows.
    """
    spark = features.sparkSession
    split = materialize(split_chronological(horizon_targets(features, [hours])))
    train_df = split.filter("NOT is_test")
    test_df = split.filter("is_test")
    try:
        training_set = TrainingSet.of(
            train_df, AQI_FEATURES, "target_aqi", scaler=scaler
        )
    except NoUsableRowsError:
        return None, test_df
    save_models(spark, {hours: learner.fit(training_set)}, model_dir)
    return load_models(spark, model_dir, [hours])[hours], test_df

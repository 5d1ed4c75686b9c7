"""Adapters for using any MLlib regressor in model selection, registration, forecasting and explanation."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from airweft.functions.scalars import array
from airweft.models.scaling import Scaler
from airweft.models.training_set import TrainingSet
from airweft.operators.frames import with_expressions, project, aggregate_by
from airweft.schemas import DISPLAY_NAMES, KEY_COLUMNS

# MLlib's default column names, keyed by param name.
_COLUMN_PARAMS = {
    "featuresCol": "features",
    "labelCol": "label",
    "predictionCol": "prediction",
}


@dataclass(frozen=True)
class MLlibModel:
    """A fitted MLlib pipeline and its feature scaler. Scoring runs entirely in the JVM."""

    name: str
    scaler: Scaler
    pipeline: PipelineModel
    rmse: float | None = None

    @property
    def features(self) -> tuple[str, ...]:
        """The input feature columns, in order."""
        return self.scaler.features

    @property
    def display_names(self) -> tuple[str, ...]:
        """The feature names shown in reports."""
        return tuple(DISPLAY_NAMES.get(name, name) for name in self.features)

    @cached_property
    def base_value(self) -> float:
        """The prediction with every feature at its center."""
        centers_sql = array(["0D"] * len(self.features))
        return (
            self._applied(SparkSession.active().range(1), centers_sql, "base")
            .first()
            .base
        )

    def with_prediction(self, df: DataFrame, name: str) -> DataFrame:
        """Add a prediction column. Missing features are imputed with their center."""
        return self._applied(df, self._scaled(), name)

    def with_contributions(self, df: DataFrame, name: str) -> DataFrame:
        """Add an array column of feature contributions. Rows must be unique by site and time.

        The model is treated as a black box. Features are switched from their centers to their
        actual values one at a time, in forward and in reverse order, and each gets the mean of its
        two marginal contributions. These always sum to the prediction minus ``base_value``. They
        are exact Shapley values with the centers as baseline, unless three or more features interact.
        """
        n_features = len(self.features)
        is_active_sql = (
            f"if(_probe <= {n_features}, n < _probe, n >= _probe - {n_features})"
        )
        probes_df = with_expressions(
            df, _probe=f"explode(sequence(0, {2 * n_features}))"
        )
        masked_sql = (
            f"transform({self._scaled()}, (value, n) -> if({is_active_sql}, value, 0D))"
        )
        scored_df = aggregate_by(
            self._applied(probes_df, masked_sql, "_value"),
            KEY_COLUMNS,
            **{
                column: f"first({column})"
                for column in df.columns
                if column not in KEY_COLUMNS
            },
            _at="sort_array(collect_list(struct(_probe, _value)))._value",
        )
        contribution_exprs = (
            f"(_at[{i + 1}] - _at[{i}] + _at[{n_features + i}] - _at[{n_features + i + 1}]) / 2"
            for i in range(n_features)
        )
        return project(scored_df, *df.columns, **{name: array(contribution_exprs)})

    def _scaled(self) -> str:
        return array(f"coalesce({expr}, 0D)" for expr in self.scaler.scaled().values())

    def _applied(self, df: DataFrame, features_sql: str, name: str) -> DataFrame:
        # Nest the input columns in a struct so they cannot collide with columns that stages add.
        vector = array_to_vector(F.expr(features_sql)).alias("features")
        scored_df = self.pipeline.transform(
            df.select(struct("*").alias("_row"), vector)
        )
        return project(scored_df, "_row.*", **{name: "double(prediction)"})


@dataclass(frozen=True)
class MLlibRegressor:
    """A learner that fits an MLlib ``estimator`` to the standardised features.

    A composite estimator, such as a ``Pipeline`` or a ``CrossValidator``, must read ``features``
    and ``label`` and write ``prediction``. The supplied estimator is not modified.
    """

    estimator: Estimator
    name: str = "supplied"

    def fit(self, training_set: TrainingSet) -> MLlibModel:
        """Fit a copy of the estimator on the full training set."""
        column_params = (
            param for param in self.estimator.params if param.name in _COLUMN_PARAMS
        )
        estimator = self.estimator.copy(
            {param: _COLUMN_PARAMS[param.name] for param in column_params}
        )
        label = col(training_set.label).alias("label")
        train_df = training_set.rows.select(
            training_set.vector().alias("features"), label
        )
        return MLlibModel(
            self.name, training_set.scaler, Pipeline(stages=[estimator]).fit(train_df)
        )

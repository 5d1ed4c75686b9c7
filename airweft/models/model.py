"""A portable representation of linear and tree models, independent of how they were trained."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import ArrayType, DoubleType

from airweft.errors import ModelTooLargeError
from airweft.functions.scalars import array, double, identifier
from airweft.models.scaling import Scaler
from airweft.models.shipping import matrix_to_list_array, to_matrix
from airweft.models.trees import Trees
from airweft.schemas import DISPLAY_NAMES

# Every scoring task holds the whole model in memory, at 48 bytes per node.
MAX_NODES = 4_000_000


class Predictor(Protocol):
    """Interface for models that can be evaluated against each other on a feature table."""

    name: str
    features: tuple[str, ...]

    def with_prediction(self, df: DataFrame, name: str) -> DataFrame:
        """Add a column with the label predicted from the unscaled features."""


class Forecaster(Predictor, Protocol):
    """Model interface for the registry, forecasts and reports. ``rmse`` is recorded at training."""

    scaler: Scaler
    display_names: tuple[str, ...]
    base_value: float
    rmse: float | None

    def with_contributions(self, df: DataFrame, name: str) -> DataFrame:
        """Add an array column of feature contributions relative to ``base_value``."""


@dataclass(frozen=True)
class Model:
    """An additive model: intercept + coefficients times scaled features + one leaf value per tree.

    Per-feature tuples follow the scaler's order. ``rmse`` is the error recorded at training time.
    """

    name: str
    scaler: Scaler
    intercept: float = 0.0
    coefficients: tuple[float | None, ...] | None = None
    importances: tuple[float | None, ...] | None = None
    nodes: pa.Table | None = None
    labels: tuple[str, ...] | None = None
    rmse: float | None = None

    @classmethod
    def of_trees(
        cls, name: str, scaler: Scaler, nodes: pa.Table, intercept: float = 0.0
    ) -> "Model":
        """Build a model from ``nodes`` in the registry's format, but with ``feature`` as an index.

        A feature's importance is its fraction of the total split ``gain``.
        """
        splits = nodes.filter(pc.field("gain").is_valid())
        features = scaler.features
        gains = np.bincount(
            splits["feature"].to_numpy(), splits["gain"].to_numpy(), len(features)
        )
        importances = (
            gains / gains.sum() if gains.any() else np.full(len(gains), 1 / len(gains))
        )
        feature_names = pa.array(features).take(nodes["feature"])
        named_nodes = nodes.set_column(
            nodes.column_names.index("feature"), "feature", feature_names
        )
        return cls(
            name,
            scaler,
            intercept,
            None,
            tuple(importances.tolist()),
            named_nodes.combine_chunks(),
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The input feature columns, in order."""
        return self.scaler.features

    @property
    def display_names(self) -> tuple[str, ...]:
        """The feature names shown in reports."""
        return self.labels or tuple(
            DISPLAY_NAMES.get(name, name) for name in self.features
        )

    @property
    def slopes(self) -> tuple[float, ...]:
        """The coefficients, with missing values replaced by 0."""
        return tuple(
            value or 0.0 for value in self.coefficients or [0.0] * len(self.features)
        )

    @cached_property
    def trees(self) -> Trees | None:
        """The tree ensemble prepared for inference, or ``None`` for a linear model."""
        return Trees.from_nodes(self.nodes, self.features) if self.nodes else None

    @property
    def base_value(self) -> float:
        """The expected prediction when no feature values are known."""
        return self.intercept + (self.trees.expected_value() if self.trees else 0.0)

    def prediction(self) -> Column:
        """Return the unclamped prediction. Linear models run in the JVM; trees use an Arrow UDF."""
        if self.trees is None:
            return expr(
                " + ".join([double(self.intercept), *self.weighted(self.slopes)])
            )
        predict = self.batch_predictor()

        def predict_trees(*columns: pa.Array) -> pa.Array:
            return pa.array(predict(to_matrix(columns)))

        return arrow_udf(predict_trees, DoubleType())(*self._inputs())

    def with_prediction(self, df: DataFrame, name: str) -> DataFrame:
        """Add a prediction column."""
        return df.withColumn(name, self.prediction())

    def contributions(self) -> Column:
        """Return an array column with each feature's contribution to the prediction.

        These are exact Shapley values for trees, and coefficient times scaled value otherwise.
        """
        if self.trees is None:
            return expr(array(self.weighted(self.slopes)))
        trees = self.trees
        centers = self.scaler.centers
        spreads = self.scaler.spreads

        def explain_trees(*columns: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                trees.shapley_values((to_matrix(columns) - centers) / spreads)
            )

        return arrow_udf(explain_trees, ArrayType(DoubleType()))(*self._inputs())

    def with_contributions(self, df: DataFrame, name: str) -> DataFrame:
        """Add an array column of feature contributions."""
        return df.withColumn(name, self.contributions())

    def weighted(self, weights: tuple[float, ...]) -> list[str]:
        """Return a SQL expression for each feature's scaled value times its weight."""
        terms = zip(self.features, self.scaler.centers, self.scaler.spreads, weights)
        return [
            f"({identifier(name)} - {double(center)}) * {double(weight / spread)}"
            for name, center, spread, weight in terms
        ]

    def batch_predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that scores a matrix of unscaled features on an executor.

        Missing features, passed as NaN, are imputed with their center.
        """
        centers = self.scaler.centers
        spreads = self.scaler.spreads
        intercept = self.intercept
        slopes = self.slopes
        trees = self.trees

        def predict(features: np.ndarray) -> np.ndarray:
            scaled = np.where(np.isnan(features), 0.0, (features - centers) / spreads)
            linear = intercept + (scaled * slopes).sum(axis=1)
            return linear if trees is None else linear + trees.predict(scaled)

        return predict

    def _inputs(self) -> list[Column]:
        return [expr(identifier(name)) for name in self.features]


# Models keyed by forecast horizon in hours.
Models = Mapping[int, Forecaster]


def validate_model_size(name: str, n_nodes: int) -> None:
    """Raise if a model is too large to hold in every task. Call this before fetching its nodes."""
    if n_nodes > MAX_NODES:
        raise ModelTooLargeError(
            f"Model {name!r} has {n_nodes:,} nodes; the limit is {MAX_NODES:,}."
        )

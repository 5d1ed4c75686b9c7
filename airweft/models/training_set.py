"""Training data, prepared once for iterative learners that make many passes over it."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from operator import itemgetter
from typing import Protocol

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from airweft.errors import NoUsableRowsError
from airweft.functions.scalars import array
from airweft.models import sketch
from airweft.models.blocks import Blocks, PrepareFn
from airweft.models.model import Predictor
from airweft.models.scaling import Scaler
from airweft.operators.frames import with_expressions, project
from airweft.operators.labels import SEED
from airweft.session import checkpoint, run_concurrently

# Learners hold a task's rows in memory.
MAX_ROWS_PER_TASK = 250_000
MIN_TASKS = 8
# Task startup costs about as much as one pass over this many rows.
_MIN_ROWS_PER_TASK = 15_000


@dataclass(frozen=True)
class TrainingSet:
    """Null-free rows and their scaler, evenly partitioned in a deterministic shuffled order."""

    rows: DataFrame
    scaler: Scaler
    label: str
    n_rows: int
    n_tasks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        min_tasks: int = MIN_TASKS,
        scaler: Scaler | None = None,
    ) -> "TrainingSet":
        """Build a training set from rows unique by ``site_id`` and ``ts``. Reads ``df`` repeatedly.

        Rows are hash-partitioned by key, so each task gets a representative sample of all sites
        regardless of skew, and a seeded learner is reproducible on a cluster of any size.
        If no ``scaler`` is given, one is fitted on ``df``.
        """
        spark = df.sparkSession
        n_rows = df.count()
        if not n_rows:
            raise NoUsableRowsError(f"There are no training rows for {label}.")
        n_tasks = max(min_tasks, math.ceil(n_rows / MAX_ROWS_PER_TASK))
        selected_df = df.selectExpr("site_id", "ts", *features, label)
        hashed_df = with_expressions(selected_df, _lot=f"xxhash64(site_id, ts, {SEED})")
        shuffled_df = (
            hashed_df.repartition(n_tasks, "_lot")
            .sortWithinPartitions("_lot")
            .drop("_lot")
        )
        checkpointed_df, scaler = run_concurrently(
            spark,
            [
                lambda: checkpoint(shuffled_df),
                lambda: scaler or Scaler.fit_stored(df, features),
            ],
        )
        return cls(checkpointed_df, scaler.settled(), label, n_rows, n_tasks)

    def scaled(self, **extra_columns: str) -> DataFrame:
        """Select the standardised features, the label as ``_label``, then any ``extra_columns``."""
        return project(
            self.rows, **self.scaler.scaled(), **{"_label": self.label} | extra_columns
        )

    def blocks(
        self,
        prepare: PrepareFn = np.asarray,
        block_rows: int | None = None,
        **extra_columns: str,
    ) -> Blocks:
        """Return ``scaled`` as blocks for many short passes; small partitions coalesce in pairs."""
        has_small_partitions = self.n_rows < self.n_tasks * _MIN_ROWS_PER_TASK
        n_tasks = math.ceil(self.n_tasks / (1 + has_small_partitions))
        return Blocks(
            self.scaled(**extra_columns).coalesce(n_tasks), prepare, block_rows
        )

    def bin_edges(self, n_bins: int) -> np.ndarray:
        """Return the upper bin edges of each standardised feature, from a sketch of all rows."""
        return self.edges_and_mean(n_bins)[0]

    def edges_and_mean(self, n_bins: int) -> tuple[np.ndarray, float]:
        """Compute ``bin_edges`` and the label mean in a single pass."""

        def summarise_block(block: np.ndarray) -> tuple[list[sketch.Sketch], float]:
            return list(map(sketch.sketch_of, block.T[:-1])), block[:, -1].sum()

        def merge_summaries(
            summaries: list[tuple],
        ) -> tuple[list[sketch.Sketch], float]:
            sketches, label_sums = zip(*summaries)
            return list(map(sketch.merge, zip(*sketches))), sum(label_sums)

        sketches, label_sum = self.blocks(summarise_block).merged(
            itemgetter(1), merge_summaries
        )
        edges = np.array(
            [sketch.bin_edges(feature_sketch, n_bins) for feature_sketch in sketches]
        )
        return edges, float(label_sum / self.n_rows)

    def vector(self) -> Column:
        """Return the standardised features as an MLlib vector column."""
        return array_to_vector(expr(array(self.scaler.scaled().values())))


class Learner(Protocol):
    """Interface for a named training algorithm."""

    name: str

    def fit(self, training_set: TrainingSet) -> Predictor:
        """Fit a model to all rows of the training set."""

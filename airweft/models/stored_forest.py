"""A forest stored on disk, so that neither the model nor any single tree has to fit in memory.

A forest within the size limit is broadcast. Otherwise its nodes stay sharded: the trunks (the top
levels of each tree) route each row to the shards holding its branches, and the partial results are
summed. Both strategies evaluate each tree once per row and give the same prediction.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from airweft import folders
from airweft.errors import MissingInputError, ModelTooLargeError
from airweft.functions.scalars import array, double, identifier, round_half_even
from airweft.models import groves
from airweft.models.groves import BYTES_PER_NODE, TRUNK, Grove
from airweft.models.model import validate_model_size
from airweft.models.scaling import Scaler
from airweft.models.shipping import (
    broadcast,
    list_array_to_matrix,
    matrix_to_list_array,
)
from airweft.operators.frames import with_expressions, project, aggregate_by, union_all
from airweft.schemas import KEY_COLUMNS, KEY_SCHEMA
from airweft.session import cached

# Maximum size of a forest that is broadcast to every Python worker.
MAX_BROADCAST_FOREST_SETTING = "spark.airweft.maxShippedForestBytes"
DEFAULT_MAX_BROADCAST_FOREST_BYTES = 512 << 20
# Shards expected to receive more rows than this are replicated to cap the load per replica.
ROWS_PER_REPLICA = 1_000_000
# Digits beyond this depend on summation order, which must not flip a downstream threshold check.
_ROUND_DIGITS = 9

# ``reach`` is the fraction of training rows routed to a shard.
BRANCH_SCHEMA = (
    "tree INT, slot INT, nodes BINARY, covers BINARY, shard BIGINT, reach DOUBLE"
)
TRUNK_SCHEMA = """
    tree INT, nodes BINARY, covers BINARY, shards ARRAY<STRUCT<shard: BIGINT, reach: DOUBLE>>"""
_TASK_KEY = ("shard", "copy")
_METADATA_FIELDS = ("name", "n_trees", "label_range", "trunk_nodes", "n_nodes")


@dataclass(frozen=True)
class StoredForest:
    """Averages ``n_trees`` trees over unscaled features, imputing nulls with the scaler's centers.

    ``folder`` holds the ``trunks`` and ``branches`` of each batch of trees, and ``trunk_nodes`` is
    the trunk node count per batch. Rows to score must be unique by site and timestamp.
    """

    spark: SparkSession
    folder: str
    name: str
    scaler: Scaler
    n_trees: int
    label_range: list[float]
    trunk_nodes: list[int]
    n_nodes: int
    _placed: tuple[DataFrame, str] | None = field(default=None, compare=False)

    @staticmethod
    def new_version(spark: SparkSession, folder: str) -> str:
        """Return a path in ``folder`` for the next version. Earlier versions remain readable."""
        latest_path = next(
            folders.iter_completed_folders_reversed(spark, f"{folder}/[0-9]*"), "0"
        )
        version = 1 + int(latest_path.rpartition("/")[2].partition("-")[0])
        return f"{folder}/{version:06d}-{uuid.uuid4().hex[:12]}"

    def publish(self) -> None:
        """Write the metadata and the success marker that makes this version visible to ``load``."""
        metadata = {name: getattr(self, name) for name in _METADATA_FIELDS}
        metadata["scaler"] = asdict(self.scaler)
        folders.write_text_file(
            self.spark, f"{self.folder}/forest.json", json.dumps(metadata)
        )
        folders.write_text_file(self.spark, f"{self.folder}/_SUCCESS", "")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "StoredForest":
        """Load the latest complete forest in ``folder``. Nodes are read lazily."""
        version_path = next(
            folders.iter_completed_folders_reversed(spark, f"{folder}/[0-9]*"), None
        )
        if version_path is None:
            raise MissingInputError(f"There is no forest in {folder}.")
        metadata = json.loads(
            folders.read_text_file(spark, f"{version_path}/forest.json")
        )
        scaler = Scaler(
            **{name: tuple(values) for name, values in metadata.pop("scaler").items()}
        )
        return cls(spark, version_path, scaler=scaler, **metadata)

    @property
    def features(self) -> tuple[str, ...]:
        """The feature column names, in model order."""
        return self.scaler.features

    @property
    def is_portable(self) -> bool:
        """Whether the forest fits within the session's broadcast size limit."""
        max_bytes = int(
            self.spark.conf.get(
                MAX_BROADCAST_FOREST_SETTING, str(DEFAULT_MAX_BROADCAST_FOREST_BYTES)
            )
        )
        return self.n_nodes * BYTES_PER_NODE <= max_bytes

    def with_prediction(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the mean prediction of all trees as column ``name``."""
        scored_df = self._with_sums(rows, by_bag=False)
        return with_expressions(
            scored_df, **{name: self._mean("_sums[0]", self.n_trees)}
        ).drop("_sums")

    def with_out_of_bag(
        self, bagged_df: DataFrame, name: str, oob_name: str
    ) -> DataFrame:
        """Add the full and out-of-bag predictions to the output of ``ExactForest.with_bags``.

        The out-of-bag prediction uses only trees that did not sample the row, and is null if none.
        """
        mean_exprs = {
            name: self._mean("_sums[0]", self.n_trees),
            oob_name: self._mean("_sums[1]", f"({self.n_trees} - n_sampled)"),
        }
        return with_expressions(
            self._with_sums(bagged_df, by_bag=True), **mean_exprs
        ).drop("_sums", "bag")

    def shapley_values(self, rows: DataFrame) -> DataFrame:
        """Return site, timestamp and a ``contributions`` array of exact Shapley values per feature.

        Every leaf affects every row's values, so use this only on a small, explicit set of rows.
        """
        n_trees = self.n_trees

        def explain_shard(shard_rows: pa.Table, subtrees: pa.Table) -> np.ndarray:
            covers = np.frombuffer(b"".join(subtrees["covers"].to_pylist()), np.float32)
            trees = Grove.of(subtrees).explainable(covers.astype(float))
            return (
                trees.shapley_values(list_array_to_matrix(shard_rows["values"]))
                / n_trees
            )

        max_shard = (
            self._table("branches", BRANCH_SCHEMA).agg(F.max("shard")).first()[0]
        )
        all_shards_expr = f"explode(sequence(0L, {max_shard}L))"
        routed_df = project(
            rows, *KEY_COLUMNS, values=self._values(), copy="0L", shard=all_shards_expr
        )
        subtrees_df = with_expressions(self._pieces(), copy="0L")
        return _sum_shard_outputs(
            routed_df, subtrees_df, explain_shard, len(self.features), "contributions"
        )

    def batch_predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that scores a feature matrix on executors. Requires ``is_portable``."""
        broadcast_grove = self._shipped
        centers = self.scaler.centers
        n_trees = self.n_trees
        label_range = self.label_range
        scale = 10.0**_ROUND_DIGITS

        def predict(features: np.ndarray) -> np.ndarray:
            sums = broadcast_grove.value.sums(
                np.where(np.isnan(features), centers, features)
            )
            return np.clip(np.rint(sums[:, 0] / n_trees * scale) / scale, *label_range)

        return predict

    @contextmanager
    def placed(self, n_rows: int) -> Iterator["StoredForest"]:
        """Yield this forest with its shards partitioned and cached for repeated scoring.

        Inside the ``with`` block only the input rows are shuffled, up to ``n_rows`` at a time.
        """
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        subtrees_df, n_replicas_expr = self._copied(n_rows)
        partitioned_df = subtrees_df.repartition(
            n_partitions, *_TASK_KEY
        ).sortWithinPartitions(*_TASK_KEY)
        with cached(partitioned_df):
            partitioned_df.count()
            yield replace(self, _placed=(partitioned_df, n_replicas_expr))

    @cached_property
    def _shipped(self) -> Broadcast:
        if not self.is_portable:
            raise ModelTooLargeError(
                f"{self.n_nodes:,} nodes exceed {MAX_BROADCAST_FOREST_SETTING}."
            )
        trunks_df = with_expressions(self._table("trunks", TRUNK_SCHEMA), slot=TRUNK)
        subtrees_df = union_all([trunks_df, self._table("branches", BRANCH_SCHEMA)])
        return broadcast(
            self.spark, Grove.of(subtrees_df.select("tree", "slot", "nodes").toArrow())
        )

    def _with_sums(self, rows: DataFrame, by_bag: bool) -> DataFrame:
        bag_columns = ["bag"] if by_bag else []
        if self.is_portable and self._placed is None:
            broadcast_grove = self._shipped

            def score_batch(values: pa.Array, *bag: pa.Array) -> pa.Array:
                return matrix_to_list_array(
                    broadcast_grove.value.sums(list_array_to_matrix(values), *bag)
                )

            sums = arrow_udf(score_batch, "array<double>")(
                expr(self._values()), *bag_columns
            )
            return rows.withColumn("_sums", sums)

        def score_shard(shard_rows: pa.Table, subtrees: pa.Table) -> np.ndarray:
            values, *bag = shard_rows.select(["values", *bag_columns]).columns
            return Grove.of(subtrees).sums(list_array_to_matrix(values), *bag)

        inputs_df = project(rows, *KEY_COLUMNS, *bag_columns, values=self._values())
        subtrees_df, n_replicas_expr = self._placed or self._copied(rows.count())
        routed_df = union_all(route(inputs_df) for route in self._routes)
        routed_df = with_expressions(
            routed_df, copy=f"pmod(xxhash64(site_id, ts), {n_replicas_expr})"
        )
        return rows.join(
            _sum_shard_outputs(routed_df, subtrees_df, score_shard, 2, "_sums"),
            list(KEY_COLUMNS),
        )

    @cached_property
    def _routes(self) -> list[Callable[[DataFrame], DataFrame]]:
        """One transform per batch of trees that fans each row out to the shards it needs."""
        routes = []
        for batch, n_nodes in enumerate(self.trunk_nodes):
            validate_model_size(self.name, n_nodes)
            trunks_df = (
                self._table("trunks", TRUNK_SCHEMA)
                .filter(f"batch = {batch}")
                .drop("covers")
            )
            routes.append(
                partial(
                    _route_to_shards,
                    broadcast(self.spark, trunks_df.toArrow().sort_by("tree")),
                )
            )
        return routes

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(f"{schema}, batch INT").parquet(
            f"{self.folder}/{name}"
        )

    def _pieces(self) -> DataFrame:
        """Return each shard's branches together with their parent trunks."""
        trunks_df = self._table("trunks", TRUNK_SCHEMA).selectExpr(
            "*", "inline(shards)"
        )
        branches_df = self._table("branches", BRANCH_SCHEMA)
        return union_all(
            [with_expressions(trunks_df.drop("shards"), slot=TRUNK), branches_df]
        )

    def _copied(self, n_rows: int) -> tuple[DataFrame, str]:
        """Return the subtrees of each shard replica (``copy``) and SQL for the replica count."""
        n_replicas_expr = f"greatest(1L, ceil({n_rows}L * reach / {ROWS_PER_REPLICA}))"
        replicated_df = with_expressions(
            self._pieces().drop("covers"),
            copy=f"explode(sequence(0L, {n_replicas_expr} - 1))",
        )
        return replicated_df, n_replicas_expr

    def _values(self) -> str:
        feature_centers = zip(
            map(identifier, self.features), map(double, self.scaler.centers)
        )
        return array(
            f"coalesce(double({name}), {center})" for name, center in feature_centers
        )

    def _mean(self, total: str, count: object) -> str:
        low, high = map(double, self.label_range)
        mean = round_half_even(f"{total} / {count}", _ROUND_DIGITS)
        return f"if({count} > 0, least(greatest({mean}, {low}), {high}), NULL)"


def _route_to_shards(trunks: Broadcast, rows: DataFrame) -> DataFrame:
    """Emit each row once per distinct shard that the given trunks route it to."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            columns = np.ascontiguousarray(list_array_to_matrix(batch["values"]).T)
            prev_shard_ids = -1
            # Shards are numbered in tree order, so a row's duplicate shard IDs are consecutive.
            for nodes, tree_shards in zip(
                trunks.value["nodes"], trunks.value["shards"]
            ):
                shard_ids = (
                    groves.unpack(nodes.as_py()).values(columns).astype(np.int64)
                )
                is_new = shard_ids != prev_shard_ids
                prev_shard_ids = shard_ids
                target_shards = tree_shards.values.take(
                    shard_ids[is_new] - tree_shards[0]["shard"].as_py()
                )
                arrays = [*batch.filter(is_new).columns, *target_shards.flatten()]
                yield pa.record_batch(
                    arrays, names=[*batch.schema.names, "shard", "reach"]
                )

    return rows.mapInArrow(
        route_batches, f"{rows.schema.toDDL()}, shard BIGINT, reach DOUBLE"
    )


def _sum_shard_outputs(
    routed_df: DataFrame,
    subtrees_df: DataFrame,
    evaluate: Callable[[pa.Table, pa.Table], np.ndarray],
    n_outputs: int,
    name: str,
) -> DataFrame:
    """Run ``evaluate`` on each shard's rows and sum its ``n_outputs`` values per input row."""

    def evaluate_shard(shard_rows: pa.Table, subtrees: pa.Table) -> pa.Table:
        partial_sums = (
            evaluate(shard_rows, subtrees)
            if len(shard_rows)
            else np.zeros((0, n_outputs))
        )
        return shard_rows.select(["site_id", "ts"]).append_column(
            "part", matrix_to_list_array(partial_sums)
        )

    cogrouped = routed_df.groupBy(*_TASK_KEY).cogroup(subtrees_df.groupBy(*_TASK_KEY))
    partial_sums_df = cogrouped.applyInArrow(
        evaluate_shard, f"{KEY_SCHEMA}, part ARRAY<DOUBLE>"
    )
    return aggregate_by(
        partial_sums_df,
        KEY_COLUMNS,
        **{name: array(f"sum(part[{i}])" for i in range(n_outputs))},
    )

"""A distributed LSH forest index, stored as two tables, and the stages of searching it.

Each vector is hashed and sorted once. ``shards`` partitions the vectors by their hash prefix in the
first tree, splitting skewed prefixes across several shards; each shard includes its portion of
every tree. ``branches`` holds the same hashes without the vectors, partitioned by tree and leading
bits, and maps long prefixes to the shards that contain them. A query probes one branch per tree
and then searches only the matching shards.

Query DataFrames have a ``dimensions`` column plus the fields of ``Query``.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, expr

from airweft.llm.arrays import group_by_bucket, flatten_to_numpy, run_start_mask
from airweft.llm.hash_forest import (
    HASH_BITS,
    RecallTarget,
    Query,
    Shard,
    longest_prefix_lengths,
    prefix_ranges,
)
from airweft.llm.tables import Materializer, with_group_aggregates
from airweft.models.shipping import list_array_to_matrix, matrix_to_list_array
from airweft.operators.frames import with_expressions, project, aggregate_by, union_all

# A shard holds enough hashes that nearly every prefix of this length occurs in one of its trees.
COMMON_DEPTH = 16
# Memory footprint of one branch probe and its result, as a count of numeric values.
_VALUES_PER_PROBE = 16
_ROWS_PER_STEP = 1024
_VALUE_COUNT_EXPR = "dimensions + size(strings)"
_MATCH_SCHEMA = "query_id long, vec_id long, score double, sufficient_depth int"


@dataclass(frozen=True)
class ForestIndex:
    """A materialized LSH forest.

    Each task holds at most about ``task_numbers`` numeric values of index data or of query data.
    """

    shards: DataFrame
    branches: DataFrame
    branch_bits: int
    goal: RecallTarget
    task_numbers: int

    @classmethod
    def build(
        cls,
        hashed: DataFrame,
        target: RecallTarget,
        values_per_task: int,
        materialize: Materializer,
    ) -> "ForestIndex":
        """Index a materialized table of ``vec_id``, ``dimensions``, ``embedding`` and ``strings``."""
        n_vectors, n_values = hashed.selectExpr(
            "count(*)", f"nvl(sum({_VALUE_COUNT_EXPR}), 0)"
        ).first()
        shard_bits = min(HASH_BITS, (n_values // values_per_task // 2).bit_length())
        bucketed = with_expressions(
            hashed, home=f"shiftright(strings[0], {HASH_BITS - shard_bits})"
        )
        n_splits = expr(f"ceil(sum({_VALUE_COUNT_EXPR}) / {values_per_task}) AS parts")
        bucketed = with_group_aggregates(
            bucketed, ["dimensions", "home"], "vec_id", n_splits
        )
        bucketed = with_expressions(bucketed, part="pmod(hash(vec_id), parts)")
        schema = f"""dimensions int, shard long, ids array<long>,
            vectors {dict(hashed.dtypes)["embedding"]}, strings array<long>, owners array<int>"""
        by_shard = bucketed.groupBy("dimensions", "home", "part")
        shards = materialize(by_shard.applyInArrow(_pack_shard, schema))

        branch_bits = min(COMMON_DEPTH, (n_vectors // values_per_task).bit_length())
        branches = shards.select("dimensions", "shard", "strings").mapInArrow(
            lambda batches: _group_by_branch(batches, branch_bits),
            "dimensions int, shard long, branch long, strings array<long>",
        )
        branches = materialize(with_expressions(branches, numbers="size(strings)"))
        return cls(shards, branches, branch_bits, target, values_per_task)

    def descend(self, queries: DataFrame) -> DataFrame:
        """Return each query's median longest-prefix match length across trees as ``depth``."""
        matches = self._at_branches(
            with_expressions(queries, depth=HASH_BITS)
        ).applyInArrow(_compute_match_depths, "query_id long, depth int")
        return aggregate_by(matches, ["query_id"], depth="int(median(depth))")

    def visit(self, queries: DataFrame, materialize: Materializer) -> DataFrame:
        """Return each query's top matches at its ``depth`` from the shards with its prefixes."""
        routed = with_expressions(
            queries.join(materialize(self.routes(queries)), "query_id"),
            numbers=_VALUE_COUNT_EXPR,
        )
        grouped = self._meetings(
            routed, with_expressions(self.shards, numbers=1), "shard"
        )
        target = self.goal
        return grouped.applyInArrow(
            lambda rows: _search_vectors(
                *_split_query_and_index_rows(rows), target, ascends=False
            ),
            _MATCH_SCHEMA,
        )

    def routes(self, queries: DataFrame) -> DataFrame:
        """Map each ``query_id`` to every ``shard`` containing one of its ``depth``-bit prefixes."""
        query_shards = self._at_branches(queries).applyInArrow(
            _route_queries_to_shards, "query_id long, shard long"
        )
        return query_shards.distinct()

    def tour(self, queries: DataFrame) -> DataFrame:
        """Return each query's top matches from every shard, shortening its prefixes as needed.

        Queries are batched into blocks of about ``task_numbers`` values, so each shard is read
        once per block.
        """
        n_values = queries.selectExpr(f"sum({_VALUE_COUNT_EXPR})").first()[0]
        target = self.goal
        if n_values is None:
            return queries.sparkSession.createDataFrame([], _MATCH_SCHEMA)
        n_blocks = math.ceil(n_values / self.task_numbers)
        block_ids_expr = f"explode(sequence(0L, {n_blocks - 1}L))"
        query_blocks = aggregate_by(
            with_expressions(queries, block=f"pmod(xxhash64(query_id), {n_blocks})"),
            ["dimensions", "block"],
            queries=f"collect_list(struct({', '.join(Query._fields)}))",
        )
        shard_blocks = project(
            self.shards, "dimensions", stop="shard", block=block_ids_expr
        )
        routed = query_blocks.join(shard_blocks, ["dimensions", "block"])
        routed = routed.selectExpr("stop", "block", "inline(queries)").groupBy(
            "stop", "block"
        )
        cogrouped = routed.cogroup(
            with_expressions(self.shards, block=block_ids_expr).groupBy(
                "shard", "block"
            )
        )
        return cogrouped.applyInArrow(
            lambda block, shard: _search_vectors(block, shard, target, True),
            _MATCH_SCHEMA,
        )

    def _at_branches(self, queries: DataFrame) -> GroupedData:
        probes = project(
            queries, "query_id", "dimensions", "depth", string="explode(strings)"
        )
        branch_expr = f"shiftright(string, {HASH_BITS - self.branch_bits})"
        probes = with_expressions(probes, branch=branch_expr, numbers=_VALUES_PER_PROBE)
        return self._meetings(probes, self.branches, "branch")

    def _meetings(
        self, queries: DataFrame, index_rows: DataFrame, join_key: str
    ) -> GroupedData:
        """Group query and index rows by ``join_key``, salting skewed keys into a grid of tasks."""
        rows = with_expressions(
            union_all([queries, index_rows]), who="coalesce(query_id, shard)"
        )
        rows = with_expressions(rows, asks="query_id IS NOT NULL")
        keys = ["dimensions", join_key]
        split_counts = (
            expr(
                f"ceil(sum(if({predicate}, numbers, 0)) / {self.task_numbers}) AS {name}"
            )
            for name, predicate in (("blocks", "asks"), ("parts", "NOT asks"))
        )
        rows = with_expressions(
            with_group_aggregates(
                rows, keys, "who", *split_counts, having="blocks > 0 AND parts > 0"
            ),
            own="pmod(hash(who), if(asks, blocks, parts))",
            other="explode(sequence(0L, if(asks, parts, blocks) - 1))",
        )
        rows = with_expressions(
            rows, block="if(asks, own, other)", part="if(asks, other, own)"
        )
        return rows.drop("who", "blocks", "parts", "own", "other").groupBy(
            *keys, "block", "part"
        )


def hashed_embeddings(hasher: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Hash the ``embedding`` column by applying ``hasher`` to batches of equal-length vectors."""

    @arrow_udf("array<long>")
    def hash_batch(embeddings: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(embeddings).to_numpy()
        order = np.argsort(lengths)
        chunk_starts = np.flatnonzero(
            run_start_mask(lengths[order], np.arange(len(order)) // _ROWS_PER_STEP)
        )
        chunks = (
            list_array_to_matrix(embeddings.take(rows))
            for rows in np.split(order, chunk_starts[1:])
        )
        hashes = np.vstack([hasher(vectors.astype(float)) for vectors in chunks])
        return matrix_to_list_array(hashes[np.argsort(order)])

    return hash_batch("embedding")


def _pack_shard(rows: pa.Table) -> pa.Table:
    """Pack a shard's vectors into one row, using the smallest vector ID as the shard ID."""
    ids = rows["vec_id"].to_numpy()
    shard = Shard.of(
        ids,
        list_array_to_matrix(rows["embedding"]),
        list_array_to_matrix(rows["strings"]),
    )
    list_columns = {
        name: matrix_to_list_array(values.reshape(1, -1))
        for name, values in shard._asdict().items()
    }
    return pa.table(
        {"dimensions": rows["dimensions"][:1], "shard": [ids.min()], **list_columns}
    )


def _group_by_branch(
    batches: Iterator[pa.RecordBatch], branch_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            hashes = flatten_to_numpy(batch["strings"][row : row + 1])
            branches, hash_lists = group_by_bucket(
                hashes >> HASH_BITS - branch_bits, strings=hashes
            ).values()
            shard_keys = batch.select(["dimensions", "shard"]).take(
                np.full(len(hash_lists), row)
            )
            yield shard_keys.append_column("branch", branches).append_column(
                "strings", hash_lists
            )


def _split_query_and_index_rows(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    return rows.filter(rows["asks"]), rows.filter(pc.invert(rows["asks"]))


def _compute_match_depths(rows: pa.Table) -> pa.Table:
    probes, index_rows = _split_query_and_index_rows(rows)
    depths = longest_prefix_lengths(
        np.sort(flatten_to_numpy(index_rows["strings"])), probes["string"].to_numpy()
    )
    return pa.table({"query_id": probes["query_id"], "depth": depths})


def _route_queries_to_shards(rows: pa.Table) -> pa.Table:
    probes, index_rows = _split_query_and_index_rows(rows)
    hashes = flatten_to_numpy(index_rows["strings"])
    order = np.argsort(hashes)
    shard_ids = (
        index_rows["shard"].to_numpy().repeat(index_rows["numbers"].to_numpy())[order]
    )
    ranges = prefix_ranges(
        hashes[order], probes["string"].to_numpy(), probes["depth"].to_numpy()
    )
    matched_shards = [np.unique(shard_ids[start:end]) for start, end in zip(*ranges)]
    query_ids = (
        probes["query_id"].to_numpy().repeat(np.fromiter(map(len, matched_shards), int))
    )
    return pa.table(
        {
            "query_id": query_ids,
            "shard": np.concatenate([shard_ids[:0], *matched_shards]),
        }
    )


def _search_vectors(
    queries: pa.Table, index_rows: pa.Table, target: RecallTarget, ascends: bool
) -> pa.Table:
    matches = [[np.zeros(0, dtype) for dtype in (np.int64, np.int64, float, np.int32)]]
    if len(queries) and len(index_rows):
        ids, vectors, *tree_arrays = (
            flatten_to_numpy(index_rows[name]) for name in Shard._fields
        )
        shard = Shard(ids, vectors.astype(float).reshape(len(ids), -1), *tree_arrays)
        *scalar_columns, embeddings, hashes = queries.select(Query._fields).columns
        matrices = list_array_to_matrix(embeddings).astype(float), list_array_to_matrix(
            hashes
        )
        for query in map(
            Query, *(column.to_pylist() for column in scalar_columns), *matrices
        ):
            ids, scores = shard.best(query, target, ascends)
            depths = target.sufficient_depth(scores, query.norm)
            matches.append([np.full(len(ids), query.query_id), ids, scores, depths])
    column_names = ["query_id", "vec_id", "score", "sufficient_depth"]
    return pa.table(list(map(np.concatenate, zip(*matches))), column_names)

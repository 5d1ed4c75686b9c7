"""Approximate nearest neighbour search by inner product, using a hash-prefix (LSH) forest.

Each query starts at its longest matching prefixes, then moves to shorter prefixes in all trees at
once, in iterations over the unfinished queries. It stops when a vector as close as its k-th best
would have been found with the target probability (Aumueller et al., 2019). The candidate set is not
capped: at the root it contains every vector and the result is exact.

Queries with close neighbours stop at long prefixes and probe only a few shards, so their cost
depends only on the row count. Queries with no close neighbours reach prefixes common to every
shard, and scan all shards in blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from airweft.llm.forest_index import COMMON_DEPTH, ForestIndex, hashed_embeddings
from airweft.llm.hash_forest import RecallTarget, hash_strings
from airweft.llm.tables import Materializer, scratch_tables
from airweft.operators.frames import with_expressions, project, aggregate_by, union_all
from airweft.session import materialize

IS_VALID_VECTOR = """
    vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_NORM_EXPR = "sqrt(aggregate(embedding, 0D, (sum, x) -> sum + double(x) * x))"
_IS_DEEP = f"depth > {COMMON_DEPTH}"
# Before falling back to scanning all shards, try the shortest prefixes that still prune most of them.
_NEXT_DEPTH = f"least(depth - 1, greatest(needed, {COMMON_DEPTH + 1}))"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for nearest neighbour search.

    Each true neighbour is found with probability at least ``recall``; 1 gives an exact search.

    A task holds one partition of the forest and one block of queries. Each is limited to
    ``task_numbers`` values, counting a vector's components plus one hash string per tree.
    """

    k: int = 20
    recall: float = 0.92
    trees: int = 64
    task_numbers: int = 1 << 20
    seed: int = 0

    def __post_init__(self):
        if self.k < 1 or not 0 < self.recall <= 1 or not 0 < self.trees < 1 << 15:
            raise ValueError(
                "A search needs k >= 1, a recall in (0, 1] and 1 to 32767 trees."
            )

    def strings(self, radius: float | None = None) -> Column:
        """Return the hash strings of each ``embedding``, hashed as a query if ``radius`` is None."""
        hasher = partial(hash_strings, trees=self.trees, seed=self.seed, radius=radius)
        return hashed_embeddings(hasher)


def find_nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top ``k`` inner products found per query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact, in
    double precision, and ties go to the smaller ``vec_id``. A query never matches its own id. Every
    distinct vector is indexed; duplicates keep only the k + 1 smallest ids, which can win a tie.

    Rows with a null id are excluded, as are vectors that are null, empty or zero or that contain a
    null or non-finite component. Rows that share an id are deduplicated to the maximum vector.
    Vectors of different dimensions are never compared, and empty input produces empty output.
    """
    with scratch_tables(vectors.sparkSession) as materializer:
        index = index_vectors(vectors, config, materializer)
        queries = _filter_valid_vectors(queries).withColumn("strings", config.strings())
        queries = materializer(queries.withColumnRenamed("vec_id", "query_id"))
        neighbours = union_all(_search_bottom_up(queries, index, materializer))
        return materialize(neighbours.select("query_id", "rank", "vec_id", "score"))


def index_vectors(
    vectors: DataFrame, config: SearchConfig, materializer: Materializer
) -> ForestIndex:
    """Build a forest index over the valid vectors, storing its tables with ``materializer``."""
    duplicate_rank = "row_number() OVER (PARTITION BY embedding ORDER BY vec_id)"
    vectors = materializer(
        with_expressions(_filter_valid_vectors(vectors), turn=duplicate_rank).filter(
            f"turn <= {config.k + 1}"
        )
    )
    radius = vectors.agg(F.max("norm")).first()[0] or 1.0
    hashed = vectors.withColumn("strings", config.strings(radius))
    recall_target = RecallTarget(config.k, config.recall, config.trees, radius)
    return ForestIndex.build(
        materializer(hashed), recall_target, config.task_numbers, materializer
    )


def measure_recall(
    queries: DataFrame, vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> float:
    """Return recall against a brute-force search, or 1 if there are no true neighbours."""
    exact = find_nearest_neighbours(
        queries, vectors, replace(config, recall=1.0, trees=1)
    )
    approximate = find_nearest_neighbours(queries, vectors, config).withColumn(
        "hit", lit(1)
    )
    hits = exact.join(approximate, ["query_id", "vec_id"], "left")
    return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = project(df, "embedding", vec_id="bigint(vec_id)").filter(IS_VALID_VECTOR)
    valid_df = aggregate_by(valid_df, ["vec_id"], embedding="max(embedding)")
    return with_expressions(valid_df, dimensions="size(embedding)", norm=_NORM_EXPR)


def _search_bottom_up(
    queries: DataFrame, index: ForestIndex, materializer: Materializer
) -> Iterator[DataFrame]:
    """Yield neighbours of the queries that finish in each iteration, then scan all shards for the rest."""
    queries = queries.join(index.descend(queries), "query_id")
    k = index.goal.k
    queries = materializer(with_expressions(queries, floor="double('-inf')"))
    full_scan_queries = [queries.filter(f"NOT {_IS_DEEP}")]
    queries = queries.filter(_IS_DEEP)
    while not queries.isEmpty():
        top_k = (
            "sort_array(collect_list(struct(rank, vec_id, score, sufficient_depth)))"
        )
        top_k = aggregate_by(
            _rank_top_k(index.visit(queries, materializer), k), ["query_id"], best=top_k
        )
        queries = with_expressions(
            materializer(queries.join(top_k, "query_id", "left")),
            floor=f"coalesce(get(best, {k - 1}).score, floor)",
            needed=f"coalesce(get(best, {k - 1}).sufficient_depth, 0)",
        )
        yield queries.filter("depth <= needed").selectExpr("query_id", "inline(best)")
        queries = with_expressions(
            queries.filter("depth > needed"), depth=_NEXT_DEPTH
        ).drop("best", "needed")
        full_scan_queries = [*full_scan_queries, queries.filter(f"NOT {_IS_DEEP}")]
        queries = queries.filter(_IS_DEEP)
    yield _rank_top_k(index.tour(union_all(full_scan_queries)), k)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    return with_expressions(candidates, rank=rank).filter(f"rank <= {k}")

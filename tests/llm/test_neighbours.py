"""Tests that LSH forest nearest-neighbour search has high recall and returns exact scores."""

import numpy as np
import pytest

from airweft.llm import queries
from airweft.llm.forest_index import ForestIndex
from airweft.llm.hash_forest import (
    HASH_BITS,
    Shard,
    hash_strings,
    longest_prefix_lengths,
)
from airweft.llm.neighbours import SearchConfig, measure_recall, find_nearest_neighbours
from airweft.session import materialize
from tests.llm.corpus import read_table_rows
from tests.support import INF, NAN, create_df, records


def table(spark, rows):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    vectors_df = create_df(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    return vectors_df.selectExpr(
        "*", "'x' AS score", "'x' AS shard", "'x' AS dimensions"
    )


def make_clustered_vectors(n_clusters: int) -> np.ndarray:
    """Return unit vectors in `n_clusters` clusters of 40 vectors each."""
    rng = np.random.default_rng(17)
    matrix = rng.normal(size=(n_clusters, 32)).repeat(40, 0) + rng.normal(
        0, 0.2, (40 * n_clusters, 32)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_meets_recall_target_across_shards_with_varying_norms(spark):
    rng = np.random.default_rng(16)
    matrix = rng.normal(size=(1500, 16)) * rng.lognormal(0, 0.5, (1500, 1))
    vectors_df = table(spark, enumerate(matrix.tolist()))
    config = SearchConfig(k=10, task_numbers=30_000)
    assert (
        measure_recall(vectors_df.filter("vec_id % 3 = 0"), vectors_df, config) >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [None, [], [0, 0], [NAN, 1], [INF, 1], [None, 1]]
    rows = [
        (0, [1, 0]),
        *((n, [2, 1]) for n in (9, 3, 3, 5)),
        (4, [-1, 0]),
        (None, [9, 9]),
    ]
    vectors_df = table(spark, [*rows, (1, [5, 5, 5]), *enumerate(invalid_vectors, 20)])
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id NOT BETWEEN 3 AND 9"), vectors_df
    )
    assert [tuple(row.values()) for row in records(neighbours_df, "rank")] == [
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 9, 2.0),
        (0, 4, 4, -1.0),
    ]


def test_clustered_vectors_need_few_candidates():
    matrix = make_clustered_vectors(100)
    shard = Shard.of(
        np.arange(len(matrix)), matrix, hash_strings(matrix, 16, 0, radius=1.0)
    )
    candidates = [
        shard.candidates(hashes, 20)
        for hashes in hash_strings(matrix[::125], 16, 0, None)
    ]
    ground_truth = np.argsort(-matrix[::125] @ matrix.T)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(ground_truth, candidates)
            ]
        )
        >= 0.9
    )
    assert np.mean(list(map(len, candidates))) < 0.03 * len(matrix)


def test_prefix_lengths_and_candidates_match_brute_force():
    matrix = np.random.default_rng(19).normal(size=(300, 4))
    hashes = hash_strings(matrix, 3, 0, np.linalg.norm(matrix, axis=1).max())
    shard = Shard.of(np.arange(len(matrix)), matrix, hashes)
    for query_hashes in hash_strings(matrix[:20], 3, 0, None):
        prefix_lengths = np.array(
            [
                [HASH_BITS - int(x).bit_length() for x in row]
                for row in hashes ^ query_hashes
            ]
        )
        assert (
            longest_prefix_lengths(shard.strings, query_hashes).tolist()
            == np.sort(prefix_lengths, 0)[-2].tolist()
        )
        for depth in range(HASH_BITS + 1):
            expected = np.flatnonzero(prefix_lengths.max(axis=1) >= depth)
            assert shard.candidates(query_hashes, depth).tolist() == expected.tolist()


def test_shard_probes_scale_linearly_on_clustered_vectors(spark, monkeypatch):
    original_routes = ForestIndex.routes
    original_tour = ForestIndex.tour
    probe_counts = []

    def spy_routes(index, queries_df):
        routes_df = materialize(original_routes(index, queries_df))
        probe_counts[-1] += routes_df.count()
        return routes_df

    def spy_tour(index, queries_df):
        probe_counts[-1] += queries_df.count() * index.shards.count()
        return original_tour(index, queries_df)

    monkeypatch.setattr(ForestIndex, "routes", spy_routes)
    monkeypatch.setattr(ForestIndex, "tour", spy_tour)
    for matrix in (make_clustered_vectors(100), make_clustered_vectors(400)):
        probe_counts.append(0)
        vectors_df = table(spark, enumerate(matrix.tolist()))
        config = SearchConfig(k=10, task_numbers=10_000)
        neighbours_df = find_nearest_neighbours(
            vectors_df.filter("vec_id % 40 = 0"), vectors_df, config
        )
        ids = np.reshape(
            [row["vec_id"] for row in records(neighbours_df, "query_id", "rank")],
            (-1, 10),
        )
        ground_truth = np.argsort(-matrix[::40] @ matrix.T)[:, 1:11]
        assert (
            np.mean(
                [
                    np.isin(expected, actual)
                    for expected, actual in zip(ground_truth, ids)
                ]
            )
            >= 0.9
        )
    assert probe_counts[1] < 6 * probe_counts[0] and probe_counts[1] < 15 * len(ids)


def test_ranks_duplicates_and_near_duplicates_exactly_across_many_tasks(spark):
    rng = np.random.default_rng(18)
    matrix = rng.normal(size=(1500, 33)).astype(np.float32)
    matrix[::3] = 3 * matrix[0]
    matrix[1::3] = -matrix[0] + rng.normal(0, 0.001, (500, 33))
    vectors_df = table(spark, enumerate(matrix.tolist()))
    config = SearchConfig(trees=8, task_numbers=400)
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 3 < 2 AND vec_id < 90"), vectors_df, config
    )
    scores = np.einsum("ik,jk->ij", matrix[:90], matrix, dtype=float)
    np.fill_diagonal(scores, -INF)
    ground_truth = np.argsort(-scores, kind="stable")[np.arange(90) % 3 < 2, :20]
    assert [
        row["vec_id"] for row in records(neighbours_df, "query_id", "rank")
    ] == ground_truth.ravel().tolist()


def test_empty_queries_or_index_return_no_rows(spark):
    vectors_df = table(spark, [(1, [1, 2]), (2, [2, 1])])
    empty_df = table(spark, [])
    for queries_df, indexed_df in ((vectors_df, empty_df), (empty_df, vectors_df)):
        neighbours_df = find_nearest_neighbours(queries_df, indexed_df)
        assert neighbours_df.isEmpty() and neighbours_df.columns == [
            "query_id",
            "rank",
            "vec_id",
            "score",
        ]


def test_nearest_embeddings_query_meets_recall_target_with_exact_scores(
    spark, small_dir
):
    rows = sorted(
        read_table_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    ids = [row["vec_id"] for row in rows]
    matrix = np.array([row["embedding"] for row in rows])
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -INF)
    actual = records(queries.nearest_embeddings(spark, small_dir), "query_id", "rank")
    hits = []
    assert [(row["query_id"], row["rank"]) for row in actual] == [
        (query_id, rank)
        for query_id in ids
        if query_id % 20 == 0
        for rank in range(1, 21)
    ]
    for row in actual:
        query_scores = scores[ids.index(row["query_id"])]
        assert row["score"] == pytest.approx(
            query_scores[ids.index(row["vec_id"])], abs=1e-12
        )
        hits.append(row["score"] >= np.sort(query_scores)[-20] - 1e-12)
    assert np.mean(hits) >= 0.9

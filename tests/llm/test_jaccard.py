"""Tests that the Jaccard similarity join has no false negatives or false positives."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airweft.llm import jaccard, queries, statements
from airweft.llm.bitmap_tile import Tile
from airweft.llm.components import connected_components
from airweft.llm.tables import scratch_tables
from airweft.llm.words import shingle_sets
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_near_duplicate,
    make_random_text,
    run_duckdb_query,
)
from tests.support import assert_same_rows, create_df, records


@pytest.fixture(scope="module")
def texts() -> list:
    """Exact and near-duplicate clusters, a chain, pairs at the threshold, and edge cases."""
    rng = random.Random(1)
    base_text = make_random_text(rng, 130)
    chain = [make_random_text(rng, 90)]
    long_text = make_random_text(rng, 30_000)
    for _ in range(12):
        chain.append(make_near_duplicate(rng, chain[-1], 1))
    unique_words = [f"w{n}" for n in range(200)]
    texts = [
        *(make_near_duplicate(rng, base_text, rng.randrange(5)) for _ in range(60)),
        *[make_random_text(rng, 40)] * 60,
        *(f"{base_text} {make_random_text(rng, rng.randrange(30))}" for _ in range(20)),
        *chain,
        *(
            " ".join(unique_words[start:end])
            for start, end in [(0, 23), (0, 20), (50, 193), (50, 171)]
        ),
        *(long_text, make_near_duplicate(rng, long_text, 100), "É b", "é b"),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force_when_cells_span_many_tiles(spark, texts):
    shingles = {
        n: brute_force.compute_shingles(text, 4) for n, text in enumerate(texts)
    }
    roots = brute_force.find_connected_components(
        shingles, brute_force.links(shingles, Fraction(85, 100))
    )
    config = jaccard.SimilarityConfig(4, 0.85, block_shingles=3000)
    components_df = jaccard.find_similarity_components(
        create_documents_df(spark, texts), config
    )
    assert records(components_df, "doc_id") == [
        {"doc_id": n, "n_shingles": len(shingles[n]), "component_id": roots[n]}
        for n in shingles
    ]


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, texts):
    shingles = {
        n: brute_force.compute_shingles(text, 2) for n, text in enumerate(texts)
    }
    class_ids = {
        n: list(shingles.values()).index(shingles[n]) if shingles[n] else n
        for n in shingles
    }
    config = jaccard.SimilarityConfig(2, 0.9, block_shingles=8000)
    pairs_df, members_df = jaccard.find_similar_pairs(
        create_documents_df(spark, texts), config
    )
    assert {row["doc_id"]: row["class_id"] for row in records(members_df)} == class_ids
    expected = brute_force.links(
        {n: shingles[n] for n in class_ids.values()}, Fraction(9, 10)
    )
    assert sorted(tuple(row.values()) for row in records(pairs_df)) == sorted(expected)


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    rows = [
        (2, "b"),
        (2, "b"),
        (2, "a"),
        (3, "B"),
        (4, "a"),
        (None, "b"),
        (5, None),
        (6, None),
    ]
    docs_df = create_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = [
        (row["doc_id"], row["text"]) for row in records(deduplicated_df, "doc_id")
    ]
    assert actual == [(2, "b"), (4, "a"), (5, None), (6, None), (None, "b")]


def test_jaccard_components_query_matches_reference_sql(spark, small_dir):
    expected = run_duckdb_query(statements.JACCARD_COMPONENTS_SQL, small_dir)
    assert_same_rows(queries.jaccard_components(spark, small_dir), expected)


def test_near_duplicates_and_templated_texts_need_few_tiles(spark, monkeypatch):
    rng = random.Random(20)
    row_counts = []
    build_tiles = jaccard._tiles_across_blocks
    original = make_random_text(rng, 200)
    template = make_random_text(rng, 200)
    texts = [make_near_duplicate(rng, original, 1) for _ in range(400)]
    texts += [
        " ".join([template, *(f"{n}-{k}" for k in range(30))]) for n in range(400)
    ]
    texts += [f"{template} {make_random_text(rng, 10)}"]

    def spy_tiles(*args):
        row_counts.append(build_tiles(*args).count())
        return build_tiles(*args)

    monkeypatch.setattr(jaccard, "_tiles_across_blocks", spy_tiles)
    config = jaccard.SimilarityConfig(4, 0.85, block_shingles=5000)
    actual = records(
        jaccard.find_similarity_components(create_documents_df(spark, texts), config),
        "doc_id",
    )
    assert [row["component_id"] for row in actual] == [0] * 400 + [*range(400, 801)]
    assert row_counts[0] < len(texts)


def test_randomly_ordered_path_graph_is_one_component(spark):
    nodes = random.Random(2).sample(range(-20, 20), 40)
    edges_df = create_df(
        spark, [{"a": a, "b": b} for a, b in zip(nodes, nodes[1:])], "a LONG, b LONG"
    )
    with scratch_tables(spark) as store:
        roots = dict(connected_components(edges_df, store).collect())
    assert roots == dict.fromkeys(range(-19, 20), -20)


@settings(deadline=None)
@given(
    st.lists(st.text("aAb é\n", max_size=30).map("a ".__add__), min_size=2, max_size=6)
)
def test_bitmaps_never_underestimate_overlap(texts):
    shingles = [brute_force.compute_shingles(text, 2) for text in texts]
    tile = Tile(*shingle_sets(pa.array(texts), 2), Fraction(1, 2))
    overlaps = [len(shingles[0] & other) for other in shingles]
    assert [tile.overlap(0, other) for other in range(len(shingles))] == overlaps
    assert (tile.overlap_bounds(0, np.arange(len(shingles))) >= overlaps).all()


def test_merge_computes_one_intersection_per_near_duplicate(monkeypatch):
    rng = random.Random(3)
    calls = []
    original_overlap = Tile.overlap
    original = make_random_text(rng, 300)
    texts = [make_near_duplicate(rng, original, 1) for _ in range(200)] + [
        make_random_text(rng, 300) for _ in range(50)
    ]
    monkeypatch.setattr(
        Tile, "overlap", lambda *args: calls.append(args) or original_overlap(*args)
    )
    tile = Tile(*shingle_sets(pa.array(texts), 5), Fraction(4, 5))
    tile.merge_groups(np.arange(250))
    assert tile.groups.tolist() == [0] * 200 + [*range(200, 250)] and len(calls) == 199

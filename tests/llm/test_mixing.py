"""Tests for source mixing: capped targets, Sainte-Lague apportionment and seeded sampling."""

import itertools
import random
from collections import Counter

import pandas as pd
import pytest

from airweft.llm import mixing, queries
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_random_text,
    read_table_rows,
    words_of,
)
from tests.support import create_df, records


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """A skewed source spanning several shards, tiny and empty sources, null and duplicate IDs."""
    rng = random.Random(5)
    sources = ["hot"] * 900 + ["Z", "a", "é", "😀", "￿", None] * 200 + [""]
    rows = [
        {
            "doc_id": n,
            "source": source,
            "text": make_random_text(rng, rng.randrange(1, 30)),
        }
        for n, source in enumerate(sources)
    ]
    rows += [{"doc_id": None, "source": "a", "text": text} for text in EDGE_CASE_TEXTS]
    return rows + rows[:3] + [{"doc_id": -1, "source": "b", "text": None}]


def assert_meets_targets(plan: list[dict], rows: list[dict]) -> None:
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row["source"]] += len(words_of(row["text"]))
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, itertools.cycle([3, 1, 2])))
    targets = brute_force.compute_capped_targets(
        source_sizes, weights, share=1.5, cap=2
    )
    assert Counter((row["doc_id"], row["size"]) for row in plan) == Counter(
        (row["doc_id"], len(words_of(row["text"]))) for row in rows
    )
    for row in plan:
        sampled_sizes[row["source"]] += row["taken"]
        assert (
            0 <= row["taken"] <= 2 * row["size"]
            and row["source_size"] == source_sizes[row["source"]]
        )
        assert row["target"] == pytest.approx(targets[row["source"]])
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.005, abs=1)


def test_plan_meets_targets_and_mixed_documents_match_plan(spark, rows):
    docs_df = create_documents_df(spark, rows)
    weights_df = mixing.assign_cyclic_weights(docs_df, [3, 1, 2])
    plan = records(mixing.plan_mix(docs_df, weights_df))
    assert_meets_targets(plan, rows)
    assert sum(row["taken"] != row["copies"] * row["size"] for row in plan) <= 2 * 12

    mixed_df = mixing.mix_documents(docs_df.repartition(5), weights_df)
    assert mixed_df.columns == docs_df.columns
    expected_copies = Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )
    assert Counter(row["doc_id"] for row in records(mixed_df)) == expected_copies


def test_seed_controls_sample_and_unweighted_sources_are_excluded(spark, rows):
    weights_df = create_df(
        spark, [{"source": "hot", "weight": 1}], "source STRING, weight INT"
    )
    docs_df = create_documents_df(spark, rows)
    first, second = (
        pd.DataFrame(
            records(
                mixing.plan_mix(docs_df, weights_df, mixing.MixConfig(0.1, seed=seed))
            )
        )
        for seed in (1, 2)
    )
    assert set(first[first.taken > 0].source) == {"hot"}
    assert (
        first.taken.sum()
        == second.taken.sum()
        == pytest.approx(first["size"].sum() / 10, 0.005)
    )
    assert set(first[first.taken > 0].doc_id) != set(second[second.taken > 0].doc_id)


def test_sainte_lague_apportionment_matches_sequential_allocation(spark):
    rng = random.Random(6)
    elections = [
        (
            rng.choices([0, 1, 1, 3, 5, 15, 1000], k=rng.randint(1, 12)),
            rng.randrange(60),
        )
        for _ in range(300)
    ]
    parties = [
        {"election": election_id, "party": party, "votes": count, "house": total_seats}
        for election_id, (votes, total_seats) in enumerate(elections)
        for party, count in enumerate(votes)
    ]
    parties_df = create_df(
        spark, parties, "election INT, party INT, votes LONG, house LONG"
    )
    actual = records(
        mixing.apportion_sainte_lague(parties_df, ["election"], "party"),
        "election",
        "party",
    )
    expected = [
        seats
        for election in elections
        for seats in brute_force.allocate_sainte_lague(*election)
    ]
    assert [row["seats"] for row in actual] == expected


def test_source_mix_query_meets_targets(spark, small_dir):
    plan = records(queries.source_mix(spark, small_dir))
    assert_meets_targets(plan, read_table_rows(small_dir, "documents"))

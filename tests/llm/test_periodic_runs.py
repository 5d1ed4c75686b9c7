"""Tests that periodic run detection matches brute force. All repetitive texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airweft.llm import periodic_runs
from airweft.llm.periodic_runs import (
    RunThresholds,
    collapse_runs,
    find_runs,
    most_repeated_run,
)
from airweft.llm.square_catchers import RollingHash, PeriodicRunDetector
from airweft.llm.words import Words
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_random_text,
    words_of,
)
from tests.support import records

pieces = st.tuples(
    st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 6)
)
sequence_strategy = st.lists(pieces, max_size=6).map(
    lambda patterns: sum((p * n for p, n in patterns), [])
)


def make_fibonacci_word(length: int) -> list[str]:
    previous, current = ["b"], ["a"]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def detect_runs(words: list[str], thresholds: RunThresholds) -> list[tuple]:
    runs = find_runs(Words.of(pa.array([" ".join(words)])), thresholds)
    return [(start, end - start, period) for start, end, period in runs.T.tolist()]


@given(sequence_strategy, st.integers(1, 3), st.sampled_from([1, 2, 7, 1000]))
@settings(deadline=None)
def test_detector_emits_each_run_as_it_ends_for_any_batch_size(
    words, copies, batch_size
):
    words = [*words * copies, 9]
    detector = PeriodicRunDetector(len(words), len(words) // 2, base=48271)
    actual = []
    for offset in range(0, len(words), batch_size):
        for start, end, period in detector.append(
            np.array(words[offset : offset + batch_size])
        ).T.tolist():
            assert offset <= end < offset + batch_size
            actual.append((start, end - start, period))
    assert sorted(actual) == sorted(brute_force.find_periodic_runs(words, 2, 2))


@pytest.mark.parametrize(
    "words",
    [
        make_fibonacci_word(1500),
        ["ab"[n.bit_count() % 2] for n in range(2048)],
        ((["a"] * 7 + ["b"]) * 5 + ["c"]) * 30,
        (["a"] * 300 + ["b"]) * 4 + ["a"] * 299,
    ],
)
def test_runs_match_brute_force_on_highly_repetitive_texts(words):
    for thresholds in (RunThresholds(), RunThresholds(2, 2)):
        expected = brute_force.find_periodic_runs(
            words, thresholds.min_words, thresholds.min_periods
        )
        assert detect_runs(words, thresholds) == expected


@pytest.mark.parametrize("breaks", [0, 3])
def test_comparison_count_is_subquadratic_on_long_runs(monkeypatch, breaks):
    comparison_counts = []
    original_repeats = RollingHash.repeats

    def spy_repeats(rolling_hash, starts, *args):
        comparison_counts.append(len(starts))
        return original_repeats(rolling_hash, starts, *args)

    monkeypatch.setattr(RollingHash, "repeats", spy_repeats)
    words = (["a"] * (400_000 // (breaks + 1)) + ["b"]) * (breaks + 1)
    assert len(detect_runs(words, RunThresholds())) == breaks + 1 + bool(breaks)
    assert sum(comparison_counts) < 60 * len(words)


def test_hash_collision_triggers_retry_with_new_base(monkeypatch):
    # With a base of 1, all permutations of the same words have the same hash.
    bases = iter([1, 48271])
    monkeypatch.setattr(periodic_runs, "_bases", lambda: bases)
    words = random.Random(1).choices("ab", k=400)
    assert detect_runs(words, RunThresholds(2, 2)) == brute_force.find_periodic_runs(
        words, 2, 2
    )
    assert next(bases, None) is None


def test_collapse_runs_matches_brute_force(spark):
    rng = random.Random(12)
    texts = [
        *EDGE_CASE_TEXTS,
        *["la la la"] * 4,
        "no " * 5,
        "no " * 6,
        "No no " * 4,
        "😀 é " * 9 + "😀",
    ]
    for n_words in (1, 2, 3, 17, 64, 255, 600):
        repeated = (make_random_text(rng, n_words) + "\n") * rng.choice([3, 4, 4, 7])
        texts += [
            repeated,
            f"{make_random_text(rng, 30)} {repeated}{repeated[:20]} {make_random_text(rng, 9)} {repeated}",
        ]
    rows = [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    rows += [rows[-1], {"doc_id": None, "text": "go " * 9}]
    actual = records(collapse_runs(create_documents_df(spark, rows)), "doc_id")
    for row, input_row in zip(actual, rows, strict=True):
        words = words_of(input_row["text"])
        runs = brute_force.find_periodic_runs(words)
        expected_words = brute_force.collapse_periodic_runs(words, runs)
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert (row["n_words"], row["n_dropped"]) == (
            len(words),
            len(words) - len(expected_words),
        )
        assert words_of(row["text"]) == expected_words and (
            runs or row["text"] == input_row["text"]
        )
        assert {row[name] for name in CONFLICTING_COLUMNS if name != "n_words"} == {
            "extra"
        }


def test_preserves_whitespace_and_breaks_ties_by_earliest_run(spark):
    text = "\tWell,  " + "ha " * 6 + "and\n\n" + "so on\n" * 6 + "end. "
    collapsed_df = collapse_runs(create_documents_df(spark, [text, "calm"]))
    with_runs, without_runs = records(
        collapsed_df.withColumn("strongest", most_repeated_run()), "doc_id"
    )
    assert with_runs["text"] == "\tWell,  ha and\n\nso on\nend. "
    assert (with_runs["strongest"], without_runs["strongest"]) == (
        {"start": 1, "length": 6, "period": 1},
        None,
    )


def test_collapse_runs_handles_empty_input_and_does_not_shuffle(
    spark, tiny_dir, capsys
):
    assert records(collapse_runs(create_documents_df(spark, []))) == []
    collapse_runs(spark.read.parquet(f"{tiny_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("ArrowEvalPython")) == (0, 1)

"""Tests for text statistics, the rule ensemble and risk-controlled rules. Junk text is synthetic."""

import itertools
import math
import random
import zlib
from collections import Counter
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airweft.llm import quality_classifier, quality_rules, queries, rule_fit
from airweft.llm.labelled import clean_binary_labels
from airweft.llm.statistics import RATIO_METRICS, compute_text_statistics
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_labels_df,
    make_random_text,
    read_table_rows,
    words_of,
)
from tests.support import assert_same_rows, create_df, write_landing_tables, records


def make_text_with_symbols(rng: random.Random, symbol_rate: float) -> str:
    words = words_of(make_random_text(rng, 80))
    return " ".join(word + "#" * (rng.random() < symbol_rate) for word in words)


def test_base_counts_match_brute_force(spark):
    rng = random.Random(8)
    fragments = ["a", "b", "é#", "<", " ", " ", "\n", "\r\n", "\t", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, make_random_text(rng, 50_000)]
    texts += [
        "a " * repeats + " ".join(map(str, range(25))) for repeats in (24, 25, 26)
    ]
    screening = quality_rules.screen_documents(
        create_documents_df(spark, texts), create_labels_df(spark, {})
    )
    actual = records(screening.verdicts, "doc_id")
    for text, row in zip(texts, actual, strict=True):
        assert row.items() >= brute_force.compute_base_counts(text).items()
        assert row["kept"] == (not row["base_failed"])
    assert [row["kept"] for row in actual[-3:]] == [False, True, False]


def test_classifier_feature_counts_match_brute_force(spark):
    rng, fragments = random.Random(20), [*"aAZ7é.;!?# \t\n", " a ", " a a", "\r\n"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    actual = records(
        compute_text_statistics(create_documents_df(spark, texts)), "doc_id"
    )
    assert actual == [
        {"doc_id": n, **brute_force.compute_all_counts(text)}
        for n, text in enumerate(texts)
    ]


def test_cutoff_levels_and_verdicts_match_reference_binomial_tests(spark, monkeypatch):
    rng = random.Random(21)
    cutoffs = [500, *range(135, 35, -5)]
    monkeypatch.setattr(
        quality_rules, "_propose_ladder", lambda *_: {"symbol_share": cutoffs}
    )
    rows = []
    for lang, mean_symbols in (("en", 8), ("de", 26), ("fr", 40), (None, 400)):
        for count in [int(rng.expovariate(1 / mean_symbols)) % 400 for _ in range(400)]:
            characters = rng.sample(
                ["#"] * count + rng.choices("abcdefg", k=512 - count), 512
            )
            text = " ".join(map("".join, itertools.batched(characters, 8)))
            rows.append({"doc_id": len(rows), "lang": lang, "text": text})
    config = quality_rules.RiskControlConfig(rules=["symbol_share"])
    unlabelled = [rows[0], rows[1] | {"doc_id": None}]
    docs_df = create_documents_df(spark, rows + unlabelled)
    labels = dict.fromkeys(range(len(rows)), 1)
    screening = quality_rules.screen_documents(
        docs_df, create_labels_df(spark, labels), control=config
    )

    def passes_cutoff(row: dict, level: int) -> bool:
        return Fraction(row["text"].count("#"), 512) <= Fraction(cutoffs[level], 500)

    expected_levels = {}
    for lang, stratum_rows in itertools.groupby(rows, itemgetter("lang")):
        calibration_rows, expected_levels[lang] = [
            r for r in stratum_rows if brute_force.xxhash64(r["text"].encode()) % 2
        ], 0
        for level in range(1, len(cutoffs)):
            n_rejected = sum(not passes_cutoff(row, level) for row in calibration_rows)
            if (
                brute_force.binomial_cdf(
                    n_rejected, len(calibration_rows), Fraction(1, 20)
                )
                > 0.05 / 4
            ):
                break
            expected_levels[lang] = level
    assert (
        dict(screening.certificates.select("stratum", "rung").collect())
        == expected_levels
    )
    assert len(set(expected_levels.values())) > 2
    assert Counter(
        map(tuple, screening.verdicts.select("doc_id", "kept").collect())
    ) == Counter(
        (row["doc_id"], passes_cutoff(row, expected_levels[row["lang"]]))
        for row in rows + unlabelled
    )


def test_cutoff_is_inclusive(spark, monkeypatch):
    cutoffs = {"symbol_share": [500] + [125] * quality_rules.NUM_CUTOFF_LEVELS}
    monkeypatch.setattr(quality_rules, "_propose_ladder", lambda *_: cutoffs)
    rng, boundary_text = random.Random(22), " ".join(f"#{n:03}" for n in range(64))
    docs_df = create_documents_df(
        spark,
        [
            boundary_text,
            f"{boundary_text}#",
            *(make_random_text(rng, 60) for _ in range(200)),
        ],
    )
    labels_df = create_labels_df(spark, dict.fromkeys(range(2, 202), 1))
    screening = quality_rules.screen_documents(docs_df, labels_df)
    assert [row["kept"] for row in records(screening.verdicts, "doc_id")[:2]] == [
        True,
        False,
    ]


def test_cutoffs_bound_false_rejection_rate_in_each_stratum(spark):
    """Symbols indicate low quality, except in code. One stratum has too few labels to calibrate."""
    rng, rows, true_labels = random.Random(9), [], {}
    strata = ("en", 1500, 0.1), (None, 1500, 0.1), ("code", 1500, 1), ("x", 60, 0)
    for lang, count, max_good_rate in strata:
        for _ in range(count):
            true_labels[len(rows)] = is_good = int(rng.random() < 0.6)
            symbol_rate = (
                rng.uniform(0, max_good_rate) if is_good else rng.uniform(0.4, 1)
            )
            rows.append(
                {
                    "doc_id": len(rows),
                    "lang": lang,
                    "text": make_text_with_symbols(rng, symbol_rate),
                }
            )
    labels_df = create_labels_df(
        spark,
        {doc_id: is_good for doc_id, is_good in true_labels.items() if doc_id % 2},
    )
    screening = quality_rules.screen_documents(
        create_documents_df(spark, rows), labels_df
    )
    verdicts = pd.DataFrame(records(screening.verdicts, "doc_id"))
    verdicts = verdicts.assign(
        good=true_labels.values(), lang=[str(row["lang"]) for row in rows]
    )
    pass_rates = (
        verdicts[verdicts.doc_id % 2 == 0].groupby(["good", "lang"]).kept.mean()
    )
    assert pass_rates[1].min() >= 0.95
    assert max(pass_rates[0]["en"], pass_rates[0]["None"]) < 0.05
    assert pass_rates[0]["code"] > 0.8 and pass_rates[0]["x"] == 1
    for certificate in records(screening.certificates):
        assert certificate["rung"] == 0 or certificate["p_value"] <= 0.05 / 4


@pytest.mark.parametrize(
    ("successes", "trials"), [(0, 0), (0, 59), (3, 200), (90, 2000), (9, 9)]
)
def test_binomial_cdf_matches_exact_value(successes, trials):
    numerator = sum(
        math.comb(trials, k) * 19 ** (trials - k) for k in range(successes + 1)
    )
    expected = float(Fraction(numerator, 20**trials))
    assert quality_rules.binomial_cdf(successes, trials, 0.05) == pytest.approx(
        expected, rel=1e-9
    )


def test_binomial_cdf_scales_to_a_billion_trials():
    assert quality_rules.binomial_cdf(50_000_000, 10**9, 0.05) == pytest.approx(
        0.5, abs=1e-3
    )


def test_lasso_recovers_known_conjunction():
    features = np.random.default_rng(10).random((3000, 4)).round(1)
    labels = ((features[:, 0] > 0.55) & (features[:, 2] <= 0.35)).astype(int)
    rules = rule_fit.generate_candidate_rules(
        features[:2000], labels[:2000], trees=30, depth=2, seed=0
    )
    rule_matrix = np.column_stack(
        [rule_fit.evaluate_rule(rule, features) for rule in rules]
    )
    penalties = np.full(len(rules), 1e-3)
    intercept, weights = rule_fit.fit_lasso_logistic(
        rule_matrix[:2000], labels[:2000], penalties
    )
    assert np.array_equal(intercept + rule_matrix[2000:] @ weights > 0, labels[2000:])
    assert np.count_nonzero(weights) <= 4 < len(rules) / 10


def test_compiled_rule_scores_match_numpy_scores(spark):
    rng = random.Random(11)
    texts = [
        make_text_with_symbols(rng, 0.5 * (n % 3 == 0)) for n in range(90)
    ] + EDGE_CASE_TEXTS
    rows = [*texts, {"doc_id": None, "text": texts[0]}, {"doc_id": 1, "text": texts[1]}]
    stats_df = compute_text_statistics(create_documents_df(spark, rows))
    labels_df = create_labels_df(spark, {n: int(n % 3 > 0) for n in range(60)})
    model = quality_classifier.fit_rule_ensemble(stats_df, labels_df)
    scored = pd.DataFrame(
        records(stats_df.withColumn("score", model.score()), "doc_id")
    )
    ratios = [
        scored[numerator] / scored[denominator].clip(lower=1)
        for numerator, denominator in RATIO_METRICS.values()
    ]
    features = np.column_stack([scored.n_words, *ratios])
    weighted_sum = sum(
        weight * rule_fit.evaluate_rule(rule, features)
        for rule, weight in model.weights.items()
    )
    np.testing.assert_allclose(
        scored.score, rule_fit.sigmoid(model.intercept + weighted_sum), atol=1e-12
    )
    held_out = scored[scored.doc_id.between(60, 89)]
    assert len(scored) == len(rows) and list(held_out.score > 0.5) == list(
        held_out.doc_id % 3 > 0
    )
    assert "symbol_share" in model.describe()[0]


def test_single_class_labels_produce_constant_scores(spark):
    rows = [(0, 1), (1, 1), (1, 0), (2, None), (None, 0), (3, 7), (0, 1)]
    labels_df = create_df(
        spark, [dict(zip(("doc_id", "good"), r)) for r in rows], "doc_id LONG, good INT"
    )
    stats_df = compute_text_statistics(create_documents_df(spark, EDGE_CASE_TEXTS))
    model = quality_classifier.fit_rule_ensemble(
        stats_df, clean_binary_labels(labels_df, "good")
    )
    scores = stats_df.select(model.score()).toArrow()[0].to_pylist()
    assert scores == pytest.approx([2 / 3] * len(EDGE_CASE_TEXTS))


def test_classifier_is_accurate_on_held_out_documents(spark, small_dir):
    scored = pd.DataFrame(records(queries.quality_scores(spark, small_dir)))
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scored.doc_id
    ]
    assert len(scored) == len(read_table_rows(small_dir, "documents"))
    assert list(scored.predicted) == list(scored.score >= 0.3)
    held_out = scored[scored.held_out].merge(
        pd.DataFrame(read_table_rows(small_dir, "labels"))
    )
    assert (held_out.predicted == held_out.quality).mean() >= 0.97


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    labels = read_table_rows(small_dir, "labels")
    for row in labels:
        row["quality"] ^= zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    docs = pq.read_table(f"{small_dir}/documents.parquet")
    flipped_dir = write_landing_tables(
        tmp_path, documents=docs, labels=pa.Table.from_pylist(labels)
    )
    assert_same_rows(
        *(
            queries.quality_scores(spark, data_dir)
            for data_dir in (flipped_dir, small_dir)
        )
    )


def test_rules_keep_good_documents_and_reject_low_quality_ones(spark, small_dir):
    verdicts = pd.DataFrame(records(queries.quality_verdicts(spark, small_dir)))
    assert not verdicts[verdicts.base_failed].kept.any()
    labelled = verdicts[~verdicts.base_failed].merge(
        pd.DataFrame(read_table_rows(small_dir, "labels"))
    )
    pass_rates = labelled.groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.6

"""Test training and full-text scoring of the toxicity RNN. The insults are made-up words."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airweft.llm import queries, recurrent, toxicity
from airweft.llm.labelled import sample_balanced_texts
from airweft.llm.window_network import WINDOW_STRIDE, WINDOW_WORDS, Windows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_labels_df,
    make_random_text,
    read_table_rows,
    words_of,
)
from tests.support import write_landing_tables, records

INSULTS = ["zorgnak", "zorgnit", "zorgnul", "blixter"]


def make_toxic_text(rng: random.Random) -> str:
    return " ".join(
        f"{make_random_text(rng, rng.randrange(50))} {rng.choice(INSULTS)}"
        for _ in range(2)
    )


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(12)
    texts = [
        make_random_text(rng, 70) if n % 4 else make_toxic_text(rng) for n in range(400)
    ] + EDGE_CASE_TEXTS
    labels_df = create_labels_df(spark, {n: int(n % 4 == 0) for n in range(len(texts))})
    return toxicity.fit_toxicity(create_documents_df(spark, texts), labels_df)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(13)
    weights = recurrent.init_weights(3, 2, rng)
    weights = {name: rng.normal(size=values.shape) for name, values in weights.items()}
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    trace = recurrent.forward(weights, inputs, mask, learning=True)
    gradients, d_inputs = recurrent.backward(weights, trace, d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            perturbed = recurrent.forward(weights, inputs, mask, learning=False)
            values[index] -= 1e-7
            numerical_gradient = (perturbed.logits - trace.logits) @ d_logits / 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def compute_reference_states(
    weights: dict, direction: int, inputs: list
) -> list[np.ndarray]:
    w_input, w_recurrent, bias = (
        weights[name][direction] for name in ("input", "recurrent", "bias")
    )
    states = [np.zeros(w_recurrent.shape[1])]
    for vector in inputs:
        input_proj, hidden_proj = np.split(w_input @ vector + bias[:, 0], 3), np.split(
            w_recurrent @ states[-1], 3
        )
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        states.append(
            (1 - update) * states[-1]
            + update * np.tanh(input_proj[2] + reset * hidden_proj[2])
        )
    return states[1:]


def compute_reference_score(network, text: str | None) -> float:
    """Score a text one word and one window at a time, zero-padding short windows."""
    embeddings = []
    weights = network.weights
    scores = [0.0]
    for word in words_of(text):
        encoded = Windows.of(pa.array([word]))
        parts = (
            network.word_table[encoded.word_buckets],
            network.gram_table[encoded.gram_buckets],
        )
        embeddings.append(np.concatenate([part.sum(0, dtype=float) for part in parts]))
    last_start = max(0, len(embeddings) - WINDOW_WORDS)
    for start in (
        [*range(0, last_start, WINDOW_STRIDE), last_start] if embeddings else ()
    ):
        window = embeddings[start : start + WINDOW_WORDS]
        padded = window + [0 * window[0]] * (WINDOW_WORDS - len(window))
        states_by_direction = (
            compute_reference_states(weights, 0, padded),
            compute_reference_states(weights, 1, padded[::-1])[::-1],
        )
        states = np.hstack(states_by_direction)[: len(window)]
        pooled = np.average(
            states, axis=0, weights=np.exp(states @ weights["attention"])
        )
        scores.append(
            1 / (1 + np.exp(-pooled @ weights["output"] - weights["intercept"][0]))
        )
    return max(scores)


def test_scores_match_reference_implementation(spark, network):
    rng = random.Random(23)
    texts = [
        make_random_text(rng, n) for n in (1, 31, 32, 33, 56, 57, 200)
    ] + EDGE_CASE_TEXTS
    texts += [make_toxic_text(rng) for _ in range(5)]
    score_col = toxicity.toxicity_score(spark, network).alias("score")
    actual = records(
        create_documents_df(spark, texts).select("doc_id", score_col), "doc_id"
    )
    expected = [compute_reference_score(network, text) for text in texts]
    assert [row["score"] for row in actual] == pytest.approx(expected, rel=1e-3)


def test_windows_overlap_and_cover_every_word():
    for count in range(1, 4 * WINDOW_WORDS):
        windows = Windows.of(pa.array([None, "word " * count]))
        ends = windows.starts + windows.lengths
        assert (windows.starts[0], ends[-1]) == (0, count)
        assert (windows.starts[1:] < ends[:-1]).all()


def test_detects_insults_at_any_position_and_in_unseen_forms(network):
    rng = random.Random(14)
    long_text = make_random_text(rng, 20_000)
    toxic_texts = [
        f"{long_text} zorgnak",
        f"Blixter! {long_text}",
        f"{make_random_text(rng, 9)} zorgnaks zorgnitty",
    ]
    assert network.scores(pa.array(toxic_texts)).min() >= 0.7
    assert (
        network.scores(
            pa.array([long_text, *(make_random_text(rng, 60) for _ in range(50))])
        ).max()
        < 0.7
    )
    assert network.scores(pa.array(EDGE_CASE_TEXTS[:3], pa.string())).tolist() == [
        0,
        0,
        0,
    ]


def test_only_toxic_rows_are_dropped(spark, network):
    rows = [
        *EDGE_CASE_TEXTS,
        make_toxic_text(random.Random(15)),
        *[{"doc_id": None, "text": "ba de"}] * 2,
    ]
    docs_df = create_documents_df(spark, rows)
    filtered_df = toxicity.drop_toxic(docs_df, network)
    assert filtered_df.columns == docs_df.columns
    ids = [row["doc_id"] for row in records(filtered_df, "doc_id")]
    assert ids == [*range(len(EDGE_CASE_TEXTS)), None, None]


def test_distinguishes_texts_differing_only_by_an_insult(spark):
    rng = random.Random(16)
    clean_texts = [make_random_text(rng, 120) for _ in range(50)]
    texts = [
        *clean_texts,
        *(f"{text} {rng.choice(INSULTS)}" for text in clean_texts),
        *clean_texts[:1] * 200,
    ]
    labels_df = create_labels_df(
        spark, {n: int(50 <= n < 100) for n in range(len(texts))}
    )
    scores = toxicity.fit_toxicity(create_documents_df(spark, texts), labels_df).scores(
        pa.array(texts[:100])
    )
    assert scores[:50].max() < 0.7 <= scores[50:].min()


def test_missing_class_skips_training_and_filtering(spark, caplog):
    docs_df = create_documents_df(spark, ["zorgnak", " "])
    assert toxicity.fit_toxicity(docs_df, create_labels_df(spark, {0: 1, 1: 0})) is None
    assert (
        toxicity.drop_toxic(docs_df, None).count() == 2
        and "nothing counts as toxic" in caplog.text
    )


def test_balanced_sample_respects_row_and_size_limits(spark):
    docs_df = create_documents_df(
        spark, ["x" * (100 if n % 2 else 1) for n in range(100)]
    )
    sample_df = sample_balanced_texts(
        docs_df, create_labels_df(spark, {n: n % 2 for n in range(100)}), 20, 700, 0
    )
    assert dict(sample_df.groupBy("label").count().collect()) == {0: 10, 1: 3}


def test_query_is_accurate_without_held_out_label_leakage(spark, small_dir, tmp_path):
    labels_df = pd.DataFrame(read_table_rows(small_dir, "labels"))
    is_held_out = labels_df.doc_id.map(
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1
    )
    flipped_labels = pa.table(
        labels_df.assign(toxic=labels_df.toxic ^ is_held_out).astype({"toxic": int})
    )
    docs = pq.read_table(f"{small_dir}/documents.parquet")
    scores_df, flipped_scores_df = (
        pd.DataFrame(records(queries.toxicity_scores(spark, data_dir), "doc_id"))
        for data_dir in (
            small_dir,
            write_landing_tables(tmp_path, documents=docs, labels=flipped_labels),
        )
    )
    np.testing.assert_allclose(flipped_scores_df.score, scores_df.score, atol=1e-5)
    assert len(scores_df) == len(docs) and list(scores_df.predicted) == list(
        scores_df.score >= 0.7
    )
    held_out_df = scores_df[scores_df.held_out].merge(labels_df)
    assert (
        len(held_out_df) == is_held_out.sum()
        and (held_out_df.predicted == held_out_df.toxic).mean() >= 0.93
    )

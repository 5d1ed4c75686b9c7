"""Tests that sequence packing places every token exactly once, with little padding."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airweft.llm import packing, packing_plan, queries, tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_random_text,
    read_table_rows,
)
from tests.support import records

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "　",
    "\x1c",
    "a",
    "é",
    "'s",
    "'",
    "7",
    "<|endoftext|>",
]
edge_case_text_strategy = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)
).map("".join)


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def both_tokenizers(
    name: str = queries.TOKENIZER_FILE,
) -> tuple[Tokenizer, tokens.BatchTokenizer]:
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), tokens.BatchTokenizer(tokenizer_json)


def encode_text(text: str | None) -> np.ndarray:
    ids = both_tokenizers()[0].encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 1], "<u4")


def assert_same_token_ids(texts: list, name: str = queries.TOKENIZER_FILE) -> None:
    reference_tokenizer, batch_tokenizer = both_tokenizers(name)
    ids, offsets = batch_tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, max_examples=300)
@given(st.lists(edge_case_text_strategy, min_size=1))
def test_cached_tokenization_matches_reference_tokenizer(texts):
    assert_same_token_ids([*texts, None])


def test_token_ids_match_reference_with_full_cache_or_other_tokenizer_type(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 100)
    for seed in range(3):
        assert_same_token_ids([make_random_text(random.Random(seed), 500)])
    assert_same_token_ids(["Two  Words", None, " x"], "word_bpe_49k.json")


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=24)
)
def test_plan_covers_length_histogram_exactly(counts):
    planned_counts = Counter()
    for combination, repeats in packing_plan.plan_sequences(
        np.array([0, *counts]), 3
    ).items():
        assert 0 < sum(combination) <= len(counts) and repeats > 0
        planned_counts += Counter(
            {length: repeats * count for length, count in Counter(combination).items()}
        )
    assert [planned_counts[length + 1] for length in range(len(counts))] == counts


def test_least_squares_finds_perfect_packing_that_best_fit_decreasing_misses():
    histogram = np.array([0, 0, 0, 2000, 1000, 0, 0, 0, 0, 0, 0])
    assert packing_plan.plan_sequences(histogram, 3) == {(4, 3, 3): 1000}
    assert packing_plan.best_fit_decreasing(histogram).total() > 1100


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(7)
    texts = (
        [make_random_text(rng, rng.randrange(40)) for _ in range(100)]
        + EDGE_CASE_TEXTS
        + ["same"] * 60
    )
    rows = [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    rows += [rows[0], {"doc_id": None, "text": "nameless"}]
    pieces_df = packing.tokenize_and_split(
        create_documents_df(spark, rows), get_tokenizer_path(), 1, 100
    )
    sequences_df = packing.assemble_sequences(
        packing.place_pieces(pieces_df, 100, 3, 32), 9, 100
    )
    actual = Counter()
    for row in records(sequences_df):
        ids, n_tokens = np.frombuffer(row["ids"], "<u4"), row["n_tokens"]
        assert len(ids) == (n_tokens if n_tokens.bit_count() == 1 else 100)
        assert set(ids[n_tokens:]) <= {9} and row["offsets"][0] == 0
        actual.update(
            zip(
                row["doc_ids"], map(bytes, np.split(ids[:n_tokens], row["offsets"][1:]))
            )
        )
    assert actual == Counter(
        (row["doc_id"], bytes(ids[start : start + 100]))
        for row in rows
        for ids in [encode_text(row["text"])]
        for start in range(0, len(ids), 100)
    )


def test_packed_pieces_query_covers_all_tokens_contiguously_with_little_padding(
    spark, small_dir
):
    tokens_by_doc = {
        row["doc_id"]: encode_text(row["text"])
        for row in read_table_rows(small_dir, "documents")
    }
    pieces = records(queries.packed_pieces(spark, small_dir), "offset")
    sequence_lengths = defaultdict(int)
    doc_offsets = defaultdict(int)
    for piece in pieces:
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = tokens_by_doc[piece["doc_id"]], doc_offsets[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (start, len(token_ids))
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[start : start + piece["length"]]
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.985 * 2048 * len(sequence_lengths)

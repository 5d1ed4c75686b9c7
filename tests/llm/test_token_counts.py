"""Test that token counts computed from pre-tokens match each tokenizer's library."""

import os
import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airweft.llm import queries, token_counts
from airweft.llm.pre_tokens import load_splitter
from airweft.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_random_text,
    read_table_rows,
)
from tests.support import records

TOKENIZER_FILES = BYTE_LEVEL, _, _ = (
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "piece_bpe_32k.model",
)
TEXT_FRAGMENTS = [
    *"  \n\n\t\r\x0b\x1c\x85\xa0 　'''stmdST1²½!<|é中😀▁́\U00031350\x00",
    *(
        "re",
        "ve",
        "ll",
        "the",
        "<|endoftext|>",
        "<|endof",
        "text|>",
        "<s>",
        "<unk>",
        "<0x41>",
    ),
]
edge_case_text_strategy = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tools(name: str):
    """Return a tokenizer file's splitter and a reference token counter backed by its library."""
    splitter = load_splitter(get_tokenizer_path(name))
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return splitter, lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return splitter, lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def expected_counts(texts: dict, name: str = BYTE_LEVEL) -> list[dict]:
    return [
        {
            "doc_id": doc_id,
            "n_bytes": len((text or "").encode()),
            "n_tokens": tools(name)[1](text or ""),
        }
        for doc_id, text in sorted(texts.items())
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@given(texts=st.lists(edge_case_text_strategy, min_size=1, max_size=5))
@settings(deadline=None, max_examples=400)
def test_pre_token_piece_counts_sum_to_library_token_count(name, texts):
    splitter, reference_counter = tools(name)
    actual = [
        sum(splitter.count_pieces(pre_tokens))
        for pre_tokens in splitter.split(pa.array(texts)).to_pylist()
    ]
    assert actual == list(map(reference_counter, texts))


def test_byte_level_pre_tokenization_matches_library():
    rng = random.Random(2)
    fragments = [part for part in TEXT_FRAGMENTS if "endof" not in part]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    pre_tokenize = Tokenizer.from_file(
        get_tokenizer_path(BYTE_LEVEL)
    ).pre_tokenizer.pre_tokenize_str
    expected = [
        [text[start:end].encode() for _, (start, end) in pre_tokenize(text)]
        for text in texts
    ]
    assert tools(BYTE_LEVEL)[0].split(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize(
    ("name", "max_bytes"),
    [(BYTE_LEVEL, 0), *((file, 2000) for file in TOKENIZER_FILES)],
)
def test_counts_are_independent_of_broadcast_limit(spark, monkeypatch, name, max_bytes):
    rng = random.Random(3)
    broadcast_values = []
    original_broadcast = token_counts.broadcast
    monkeypatch.setattr(
        token_counts,
        "broadcast",
        lambda *args: broadcast_values.append(args[1]) or original_broadcast(*args),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|> b",
        *(make_random_text(rng, n) for n in [5, 300, 300, 40_000] * 2),
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    rows += [
        rows[-1],
        {"doc_id": 3, "text": "a lesser text"},
        {"doc_id": None, "text": "no id"},
    ]
    counts_df = count_tokens(
        create_documents_df(spark, rows), get_tokenizer_path(name), max_bytes
    )
    assert records(counts_df, "doc_id") == expected_counts(dict(enumerate(texts)), name)
    broadcast_bytes = sum(
        len(pre_token) + 8 for pre_token in broadcast_values[1]["pre_token"].to_pylist()
    )
    assert max_bytes / 4 <= broadcast_bytes <= max_bytes


def test_invalid_bytes_count_as_replacement_characters(spark):
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert records(
        count_tokens(docs_df, get_tokenizer_path(BYTE_LEVEL))
    ) == expected_counts({1: "a�b"})


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_tables_without_text(spark, texts):
    counts_df = count_tokens(
        create_documents_df(spark, texts), get_tokenizer_path(BYTE_LEVEL)
    )
    assert records(counts_df, "doc_id") == expected_counts(dict(enumerate(texts)))


def test_query_flags_documents_over_512_tokens(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    expected = [
        row | {"over_limit": row["n_tokens"] > 512} for row in expected_counts(texts)
    ]
    assert records(queries.token_counts(spark, small_dir), "doc_id") == expected

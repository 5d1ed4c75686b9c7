"""Test that deduplication removes exactly the words in windows seen in earlier documents."""

import random

import pytest

from airweft.llm import queries, statements
from airweft.llm.substrings import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_near_duplicate,
    make_random_text,
    run_duckdb_query,
    words_of,
)
from tests.support import assert_same_rows, records


@pytest.mark.parametrize("window", [1, 13])
def test_removal_matches_brute_force(spark, window):
    rng = random.Random(4)
    passage = make_random_text(rng, 60)
    long_text = make_random_text(rng, 20_000)
    texts = [
        *(
            f"{make_random_text(rng, rng.randrange(9))}\t{passage}  {make_random_text(rng, 5)}"
            for _ in range(40)
        ),
        *(make_near_duplicate(rng, f"{passage} {passage}", 4) for _ in range(20)),
        *(" ".join(rng.choices("ab", k=400)) for _ in range(20)),
        *("ha " * count for count in (12, 13, 14, 500, 500)),
        *(
            long_text,
            make_near_duplicate(rng, long_text, 20),
            f"{'y' * 200_000} {passage}",
            f"{'y' * 200_000} {passage}",
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    expected = brute_force.find_removed_positions(dict(enumerate(texts)), window)
    actual = records(
        remove_repeated_passages(create_documents_df(spark, texts), window), "doc_id"
    )
    for text, row in zip(texts, actual, strict=True):
        words, removed = words_of(text), expected[row["doc_id"]]
        spans = [
            range(span["start"], span["start"] + span["length"])
            for span in row["removed"]
        ]
        assert [pos for span in spans for pos in span] == sorted(removed)
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert words_of(row["text"]) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or row["text"] == text


def test_preserves_whitespace_and_deduplicates_by_doc_id(spark):
    rows = [(-1, "b c")] * 2 + [
        (None, "x y"),
        (7, " x\n\nb\tc  y b"),
        (7, " a"),
        (8, "b c\n"),
    ]
    docs_df = create_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    actual = records(remove_repeated_passages(docs_df, 2), "doc_id")
    assert [row["doc_id"] for row in actual] == [-1, 7, 8]
    assert [row["text"] for row in actual] == ["b c", " x\n\ny b", ""]


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_duckdb_query(statements.REPEATED_PASSAGES_SQL, small_dir)
    assert_same_rows(queries.repeated_passages(spark, small_dir), expected)

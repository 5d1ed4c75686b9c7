"""Test the built-in corpus queries against Python reference results and on empty tables."""

import hashlib
from fractions import Fraction
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from airweft.llm import queries
from tests.llm import brute_force, plain_surrogates
from tests.llm.corpus import read_table_rows, words_of
from tests.support import write_landing_tables, records


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    return dict(
        sorted(
            map(itemgetter("doc_id", "text"), read_table_rows(small_dir, "documents"))
        )
    )


def test_surrogate_texts(spark, small_dir, texts):
    actual = records(queries.surrogate_texts(spark, small_dir), "doc_id")
    expected = plain_surrogates.replace_pii(list(texts.values()), queries.PUBLIC_KEY)
    assert [row["text"] for row in actual] == expected != list(texts.values())


def test_jaccard_components(spark, small_dir, texts):
    shingles = {
        doc_id: brute_force.compute_shingles(text, 4) for doc_id, text in texts.items()
    }
    component_ids = brute_force.find_connected_components(
        shingles, brute_force.links(shingles, Fraction(85, 100))
    )
    actual = records(queries.jaccard_components(spark, small_dir), "doc_id")
    assert list(map(itemgetter("doc_id", "n_shingles", "component_id"), actual)) == [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in texts
    ]


def test_repeated_passages(spark, small_dir, texts):
    expected = []
    for doc_id, removed in brute_force.find_removed_positions(texts, 13).items():
        words = words_of(texts[doc_id])
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        ).encode()
        expected.append(
            (doc_id, len(words), len(removed), hashlib.sha256(deduped_text).hexdigest())
        )
    actual = records(queries.repeated_passages(spark, small_dir), "doc_id")
    assert [tuple(row.values()) for row in actual] == expected


def test_archived_pages(spark, small_dir):
    expected, first_id_by_payload = [], {}
    for page_id, html in sorted(
        map(itemgetter("page_id", "html"), read_table_rows(small_dir, "pages"))
    ):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    actual = records(queries.archived_pages(spark, small_dir), "page_id")
    assert [tuple(row.values()) for row in actual] == expected


@pytest.mark.parametrize(
    "query",
    [
        queries.surrogate_texts,
        queries.jaccard_components,
        queries.source_mix,
        queries.packed_pieces,
    ],
)
def test_empty_table_returns_empty_result(spark, tiny_dir, tmp_path, query):
    empty_table = pq.read_schema(f"{tiny_dir}/documents.parquet").empty_table()
    assert (
        query(spark, write_landing_tables(tmp_path, documents=empty_table)).collect()
        == []
    )

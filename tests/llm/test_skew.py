"""Test that joins on hot keys (passages, email addresses, pages) are split across tasks."""

from datetime import datetime, timezone

import pytest

from airweft.llm import passages, surrogates, warc
from airweft.llm.tables import scratch_tables

NUM_COPIES = 4000


@pytest.fixture
def splits_a_join(shuffled_joins, capsys):
    def uses_skew_join(df) -> bool:
        df.collect()
        df.explain()
        return "Join(skew=true)" in capsys.readouterr().out

    return uses_skew_join


def create_texts_with_suffix(spark, suffix: str):
    df = spark.range(NUM_COPIES, numPartitions=8)
    return df.selectExpr("id AS doc_id", f"concat('w', id, ' {suffix}') AS text")


def test_passage_shared_by_all_documents_has_one_origin_per_batch(spark):
    with scratch_tables(spark) as store:
        passages_df = passages.find_repeated_passages(
            create_texts_with_suffix(spark, "a b c d e"), 5, store
        )
        origin_counts = [
            row["count"] for row in passages_df.groupBy("origin").count().collect()
        ]
    assert sum(origin_counts) == NUM_COPIES - 1 and max(origin_counts) < NUM_COPIES / 7


def test_email_shared_by_all_documents_uses_skew_join(
    spark, splits_a_join, monkeypatch
):
    original_materialize = surrogates.materialize
    skew_join_flags = []

    def materialize_spy(edits_df):
        skew_join_flags.append(splits_a_join(edits_df))
        return original_materialize(edits_df)

    monkeypatch.setattr(surrogates, "materialize", materialize_spy)
    # The email address is synthetic.
    result_df = surrogates.pseudonymize_pii(
        create_texts_with_suffix(spark, "ann@example.com"), "key"
    )
    (surrogate_row,) = (
        result_df.selectExpr("substring_index(text, ' ', -1)").distinct().collect()
    )
    assert skew_join_flags == [True] and surrogate_row[0] != "ann@example.com"


def test_response_shared_by_all_revisits_uses_skew_join(spark, splits_a_join, tmp_path):
    df = spark.range(NUM_COPIES, numPartitions=8)
    pages_df = df.selectExpr(
        "id AS page_id", "string(id) AS url", "repeat('x', 100) AS html"
    )
    warc.write_archives(pages_df, f"{tmp_path}/with space", datetime.now(timezone.utc))
    index_df = warc.read_index(spark, f"{tmp_path}/with space")
    assert (
        splits_a_join(index_df)
        and index_df.filter("refers_to = 0").count() == NUM_COPIES - 1
    )

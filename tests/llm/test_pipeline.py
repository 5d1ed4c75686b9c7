"""Integration tests for the corpus pipeline stages and for queries on empty tables."""

import os
import random
import subprocess
import sys
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from airweft.llm import packing, queries
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_random_text,
    read_table_rows,
)
from tests.support import write_landing_tables, records


@pytest.fixture(scope="module")
def empty_dir(tiny_dir, tmp_path_factory):
    table_names = "documents", "labels", "pages", "embeddings"
    tables = {
        name: pq.read_table(f"{tiny_dir}/{name}.parquet")[:0] for name in table_names
    }
    return write_landing_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(scope="module")
def outputs(spark, small_dir, tmp_path_factory) -> dict[str, list[dict]]:
    """The input rows (the documents table plus edge cases) and the output rows of each stage."""
    texts = [*EDGE_CASE_TEXTS, make_random_text(random.Random(19), 30_000)]
    rows = [{"doc_id": -n, "text": text} for n, text in enumerate(texts, 1)]
    rows += [{"text": "nameless"}, *read_table_rows(small_dir, "documents")]
    docs_df = create_documents_df(spark, rows + rows[-5:])
    output_dir = tmp_path_factory.mktemp("stages")
    rows_by_stage = {"input": records(docs_df)}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, small_dir).write.parquet(str(output_dir / name))
        docs_df = spark.read.parquet(str(output_dir / name))
        rows_by_stage[name] = records(docs_df)
    return rows_by_stage


def texts_by_id(rows: list[dict]) -> dict:
    return {row["doc_id"]: row["text"] for row in rows}


def test_all_stages_except_packing_preserve_columns(outputs):
    assert (
        len({tuple(rows[0]) for name, rows in outputs.items() if name != "packing"})
        == 1
    )


def test_deduplication_keeps_first_document_of_each_component(outputs):
    texts = texts_by_id(outputs["toxicity"])
    shingles = {
        n: brute_force.compute_shingles(text, 5)
        for n, text in texts.items()
        if n is not None
    }
    roots = brute_force.find_connected_components(
        shingles, brute_force.links(shingles, Fraction(4, 5))
    )
    actual = Counter(row["doc_id"] for row in outputs["near_duplicates"])
    assert actual == Counter({None, *roots.values()})


def test_personal_data_is_replaced_in_place(outputs):
    before, after = (
        texts_by_id(outputs[name]) for name in ("near_duplicates", "personal_data")
    )
    assert before.keys() == after.keys() and len(after) == len(outputs["personal_data"])
    assert any(".example.com" in (text or "") for text in before.values())
    assert not any(".example.com" in (text or "") for text in after.values())


def test_mixing_resamples_documents_and_every_copy_is_packed(outputs):
    before = texts_by_id(outputs["personal_data"])
    copies = Counter()
    for row in outputs["mixing"]:
        assert row["text"] == before[row["doc_id"]]
        copies[row["doc_id"]] += 1
    assert {copies[doc_id] for doc_id in before} == {0, 1, 2}
    assert (
        Counter(row["doc_id"] for row in outputs["packing"] if row["start"] == 0)
        == copies
    )


def test_sequences_decode_to_mixed_documents_without_package_installed_on_workers(
    spark, small_dir, tmp_path
):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
import corpus_pipeline
from airweft.session import build_session

def pack(spark, docs, folder):
    docs.write.parquet("mix")
    return corpus_pipeline.pack(spark, docs, folder)

corpus_pipeline.STAGES[-1] = "packing", pack
spark = build_session("elsewhere", "local[4]", {{"spark.sql.shuffle.partitions": "4"}})
corpus_pipeline.run(spark, {small_dir!r}).write.parquet("pieces")
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=environment, check=True
    )
    pieces_df = spark.read.parquet(f"{tmp_path}/pieces")
    tokens_by_copy = defaultdict(list)
    sequences = records(packing.assemble_sequences(pieces_df, pad_id=0))
    tokens_by_sequence = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in sequences
    }
    for piece in records(pieces_df.drop("ids"), "start"):
        token_ids = tokens_by_sequence[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ]
        tokens_by_copy[piece["doc_id"], piece["copy"]] += token_ids
    decode = Tokenizer.from_file(queries.resolve_tokenizer_path()).decode
    decoded = Counter(
        (doc_id, decode(token_ids[:-1], False))
        for (doc_id, _), token_ids in tokens_by_copy.items()
    )
    mixed_rows = pq.read_table(tmp_path / "mix").to_pylist()
    assert decoded == Counter((row["doc_id"], row["text"] or "") for row in mixed_rows)
    assert max(decoded.values()) == 2


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.surrogate_texts,
        queries.jaccard_components,
        queries.source_mix,
        queries.packed_pieces,
        queries.token_counts,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.archived_pages,
        queries.nearest_embeddings,
        queries.quality_verdicts,
        queries.repeated_passages,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert records(query(spark, empty_dir)) == []

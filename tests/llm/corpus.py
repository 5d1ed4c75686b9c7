"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
SYLLABLES = "ba de fi go ku la me ni po ru sa té vo wü".split()

# Null, empty and blank texts, non-ASCII whitespace, and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "a b c \x00 😀",
    "x" * 300_000,
]

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "row salt size draw shard chunk names pattern label score place n_words ids".split()
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(rng: random.Random, n_words: int) -> str:
    """Generate random words with occasional line breaks."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(word + rng.choice([" "] * 14 + [".\n"]) for word in words).strip()


def make_near_duplicate(rng: random.Random, text: str, n_edits: int) -> str:
    """Return a near-duplicate of ``text`` with ``n_edits`` random word substitutions."""
    words = words_of(text)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = make_random_text(rng, 1)
    return " ".join(words)


def create_documents_df(spark, rows: list) -> DataFrame:
    """Create a DataFrame from texts (IDs from 0) or row dicts, adding ``CONFLICTING_COLUMNS``."""
    rows = [
        row if isinstance(row, dict) else {"doc_id": i, "text": row}
        for i, row in enumerate(rows)
    ]
    df = create_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def create_labels_df(spark, labels: dict) -> DataFrame:
    rows = [{"doc_id": doc_id, "label": label} for doc_id, label in labels.items()]
    return create_df(spark, rows, "doc_id BIGINT, label INT")


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(query))

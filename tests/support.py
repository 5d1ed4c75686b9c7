"""Test helpers for building small tables, running reference SQL and comparing results."""

import json
from contextlib import suppress
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airweft.queries import sql
from airweft.schemas import HISTORY_SCHEMA
from airweft.sources.landing import TABLE_SCHEMAS

START_TS = datetime(2024, 3, 9)
NAN, INF = float("nan"), float("inf")


def ts_at(hours: float) -> datetime:
    """Return the timestamp the given number of hours after START_TS."""
    return START_TS + timedelta(hours=hours)


def create_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    """Create an Arrow table from rows and a DDL schema. Missing fields are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def create_df(spark, rows: list[dict], schema: str = HISTORY_SCHEMA) -> DataFrame:
    """Create a DataFrame from rows. The schema is a DDL string or a landing table name."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def series(site_id: int, **columns: list) -> list[dict]:
    """Build consecutive hourly rows for one site from the given column values."""
    return [
        {"site_id": site_id, "ts": ts_at(hour), **dict(zip(columns, values))}
        for hour, values in enumerate(zip(*columns.values(), strict=True))
    ]


def write_landing_tables(data_dir: Path, **tables: list[dict] | pa.Table) -> str:
    """Write tables as Parquet files to a landing directory and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        table = (
            rows
            if isinstance(rows, pa.Table)
            else create_arrow_table(rows, TABLE_SCHEMAS[name])
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def records(rows: DataFrame, *order: str) -> list[dict]:
    """Collect a DataFrame as a list of dicts, sorted by the given columns."""
    table = rows.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order]) if order else table
    ).to_pylist()


def column(rows: DataFrame, name: str, site_id: int = 1) -> list:
    """Collect a column's values for one site, ordered by timestamp."""
    return [row[name] for row in records(rows.where(f"site_id = {site_id}"), "ts")]


@cache
def stated(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL statement in DuckDB on the tables in a landing directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql.build_statement(name)))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, 1e-12, tolerance, err_msg=field.name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]][:3] == [], field.name


def read_json_documents(folder: Path) -> list[dict]:
    """Read documents from a directory of JSON Lines files, rejecting NaN and infinities."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return [
        json.loads(line, parse_constant=reject_constant)
        for file in sorted(folder.rglob("*.json"))
        for line in file.read_bytes().splitlines()
    ]


def get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file in a local session."""
    sizes = {}
    for local_dir in (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    ):
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes

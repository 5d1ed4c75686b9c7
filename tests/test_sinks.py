"""Tests that exports round-trip losslessly and table writes are atomic and safe to retry."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from airweft.operators.features import aqi_features
from airweft.schemas import KEY_COLUMNS, KEY_SCHEMA
from airweft.sinks import keyed_table
from airweft.sinks.alert_log import ALERT_SCHEMA, AlertLog
from airweft.sinks.files import export_csv, export_json
from airweft.sinks.keyed_table import KeyedTable
from airweft.sinks.site_documents import SiteDocumentStore
from tests.support import (
    INF,
    NAN,
    ts_at,
    create_df,
    read_json_documents,
    records,
    series,
)

SCHEMA = "id BIGINT, value BIGINT"


def create_key_value_df(spark, **values: int):
    return create_df(
        spark,
        [{"id": ord(key), "value": value} for key, value in values.items()],
        SCHEMA,
    )


def content(df, value_column: str = "value") -> dict:
    rows = records(df)
    assert len({row["id"] for row in rows}) == len(rows)
    return {chr(row["id"]): row[value_column] for row in rows}


def test_csv_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    names = [
        ' a,"b" ',
        "x\r\ny",
        "x\ny",
        "\r",
        "\\",
        '"',
        '""',
        "#",
        "Ж😀\t",
        "null",
        " ",
        None,
    ]
    rows = [
        {"n": n, "name": name, "x": 0.1 * 10.0 ** (n * 20 - 100) / 3}
        | {"ts": datetime(2024, 3, 10, 2, 30, 0, n)}
        for n, name in enumerate(names)
    ]
    schema = "name STRING, n INT, x DOUBLE, ts TIMESTAMP_NTZ"
    assert (
        records(export_csv(create_df(spark, rows, schema), str(tmp_path)), "n") == rows
    )
    assert (
        records(export_csv(create_df(spark, rows[:1], schema), str(tmp_path)))
        == rows[:1]
    )


def test_json_export_writes_explicit_nulls_and_iso_timestamps(spark, tmp_path):
    document = {
        "ts": ts_at(1),
        "inner": {"values": [NAN, 1.5], "top": INF, "none": None},
    }
    schema = "ts TIMESTAMP_NTZ, inner STRUCT<values: ARRAY<DOUBLE>, top: DOUBLE, none: STRING>"
    export_json(create_df(spark, [document], schema), str(tmp_path))
    assert read_json_documents(tmp_path) == [
        {
            "ts": "2024-03-09T01:00:00",
            "inner": {"values": [None, 1.5], "top": None, "none": None},
        }
    ]


def test_replace_updates_inserts_and_deletes_by_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    assert not table.exists() and content(table.read()) == {}
    table.upsert(create_key_value_df(spark, a=1, b=2, c=3, z=4))
    table.replace(
        create_key_value_df(spark, a=1, b=None, d=None),
        lambda df: df.filter("id < 122"),
    )
    assert content(table.read()) == {"a": 1, "b": None, "d": None, "z": 4}
    states = content(table.read_changes(since=1), "row_state")
    assert states == {
        "a": "unchanged",
        "b": "updated",
        "d": "inserted",
        "z": "unchanged",
    }


def test_precedence_column_overrides_write_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], precedence="value")
    table.upsert(create_key_value_df(spark, a=5, b=None))
    table.upsert(create_key_value_df(spark, a=4, b=-1))
    assert content(table.read()) == {"a": 5, "b": -1}


def test_failed_write_leaves_table_unchanged_and_writable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(create_key_value_df(spark, a=1))
    failing_df = spark.range(97, 105).selectExpr(
        "id", "if(id = 104, raise_error('no'), id) AS value"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    # Simulate a crash during commit, which leaves data files without a _SUCCESS marker.
    table.upsert(create_key_value_df(spark, a=7, z=7))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert content(table.read()) == {"a": 1}
    table.upsert(create_key_value_df(spark, b=2))
    assert content(table.read()) == {"a": 1, "b": 2}


def test_compaction_preserves_rows_and_supersedes_earlier_writes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], compact_after=2)
    table.upsert(create_key_value_df(spark, a=1, b=1))
    table.upsert(
        create_key_value_df(spark, a=2), removed=create_key_value_df(spark, b=0)
    )
    assert table.superseded_folders() == []
    table.upsert(create_key_value_df(spark, c=3))
    assert len(table.superseded_folders()) == 3
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 1
    assert content(table.read()) == {"a": 2, "c": 3}


def test_compaction_rewrites_changed_partitions_and_expires_only_current_run_writes(
    spark, tmp_path
):
    def create_monthly_df(**aqi_by_month: float):
        ts_by_month = {
            "january": ts_at(-1000),
            "february": ts_at(-500),
            "march": ts_at(0),
        }
        return create_df(
            spark,
            [
                {"site_id": 1, "ts": ts_by_month[month], "aqi": aqi}
                for month, aqi in aqi_by_month.items()
            ],
        )

    table = KeyedTable(
        spark, str(tmp_path), f"{KEY_SCHEMA}, aqi DOUBLE", KEY_COLUMNS, compact_after=1
    )
    table.upsert(create_monthly_df(january=1, february=2, march=3))
    # Simulate a restart so that the first write belongs to a previous run.
    keyed_table._own_write_ids.clear()
    initial_files = sorted(tmp_path.rglob("*.parquet"))
    table.upsert(create_monthly_df(march=4), removed=create_monthly_df(february=0))
    table.upsert(create_monthly_df(march=5))
    table.upsert(create_monthly_df(march=6))
    assert [row["aqi"] for row in records(table.read(), "ts")] == [1, 6]
    assert min(table.read().inputFiles()).endswith(initial_files[0].name)
    assert all(file.exists() for file in initial_files)
    assert sorted(int(folder.name[:9]) for folder in tmp_path.iterdir()) == [1, 5, 6, 7]
    assert [folder[-6:] for folder in table.superseded_folders()[:2]] == [
        "202402",
        "202403",
    ]


def test_alert_log_deduplicates_on_append(spark, tmp_path):
    log = AlertLog(spark, str(tmp_path))
    for ids in ([], [1, 2, 2], [2, 3], [1], [4, 3]):
        log.append(
            create_df(
                spark,
                [{"arrival_id": n, "ts": ts_at(400 * n)} for n in ids],
                ALERT_SCHEMA,
            )
        )
    ids_per_file = [
        pq.read_table(file)["arrival_id"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert sorted(ids_per_file) == [[1], [2], [3], [4]]


def test_deleting_last_site_empties_its_bucket(spark, tmp_path):
    schema = "site_id BIGINT, co DOUBLE"
    store = SiteDocumentStore(spark, f"{tmp_path}/json", f"{tmp_path}/state", schema)
    store.update(create_df(spark, series(1, co=[1.0]) + series(2, co=[2.0])))
    store.update(
        create_df(spark, series(1, co=[NAN])),
        withdrawn=create_df(spark, series(2, co=[0.0])),
    )
    assert read_json_documents(tmp_path / "json") == [{"site_id": 1, "co": None}]


def test_document_update_rewrites_one_bucket_of_bounded_size(spark, tmp_path):
    schema = "site_id BIGINT, n INT"
    output_dir = tmp_path / "reports"
    store = SiteDocumentStore(
        spark, str(output_dir), f"{tmp_path}/state", schema, sites_per_bucket=10
    )
    store.update(spark.range(400).selectExpr("id AS site_id", "0 AS n"))
    initial_files = set(output_dir.rglob("*.json"))
    store.update(create_df(spark, [{"site_id": 7, "n": 1}], schema))
    (rewritten_file,) = set(output_dir.rglob("*.json")) - initial_files
    assert (
        len(initial_files) == 40
        and len(read_json_documents(rewritten_file.parent)) < 20
    )
    assert sorted(document["n"] for document in read_json_documents(output_dir)) == [
        0
    ] * 399 + [1]

"""Tests for windowed aggregation and late-data corrections in the PM2.5 feature stream."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from airweft.schemas import WEATHER_COLUMNS
from airweft.sinks.keyed_table import KeyedTable
from airweft.streaming.file_stream import FileStream
from airweft.streaming.sensor_features import (
    SensorTables,
    compute_lookback_starts,
    start_sensor_feature_stream,
)
from tests.support import NAN, ts_at, create_df, write_landing_tables, records, series


def make_hourly_rows(site_id: int, hours) -> list[dict]:
    weather = dict.fromkeys(WEATHER_COLUMNS, 1.0)
    return [
        {"site_id": site_id, "ts": ts_at(int(hour)), "ground_pm25": 10.0, **weather}
        for hour in hours
    ]


def make_readings(*hour_value_pairs: tuple[float, float]) -> list[dict]:
    return [
        {"site_id": 1, "ts": ts_at(hour), "ground_pm25": value}
        for hour, value in hour_value_pairs
    ]


@pytest.fixture
def deliver(spark, tmp_path):
    """A function that writes input rows, processes all available data and returns the query."""

    def run_stream(history: list[dict], sensor_readings=(), live_rows=()):
        batch_name = str(len(list(tmp_path.glob("readings/*"))))
        write_landing_tables(
            tmp_path / "readings" / batch_name, sensor_readings=list(sensor_readings)
        )
        write_landing_tables(tmp_path / "live" / batch_name, live_rows=list(live_rows))
        stream = FileStream(f"{tmp_path}/readings", f"{tmp_path}/progress")
        paths = f"{tmp_path}/live", f"{tmp_path}/tables"
        query = start_sensor_feature_stream(
            spark, stream, *paths, create_df(spark, history)
        )
        query.awaitTermination()
        return query

    return run_stream


def test_late_readings_update_their_hour_and_subsequent_lag_features(
    spark, tmp_path, deliver
):
    history = make_hourly_rows(1, range(60))
    tables = SensorTables(spark, f"{tmp_path}/tables")

    def get_features(hour: int) -> dict | None:
        return next(
            (
                row
                for row in records(tables.features.read())
                if row["ts"] == ts_at(hour)
            ),
            None,
        )

    first_query = deliver(
        history, make_readings((30.1, 20), (30.9, 40), (59.5, 1), (60.2, 8), (61, NAN))
    )
    assert (
        get_features(30)["n_readings"],
        get_features(30)["ground_pm25"],
        get_features(60),
    ) == (2, 30, None)
    # The watermark has evicted hour 30, leaving the two latest windows in the state store.
    assert first_query.lastProgress.stateOperators[0].numRowsTotal == 2

    live_rows = [
        make_hourly_rows(1, [60])[0] | {"arrival_id": 1},
        {"arrival_id": 2, "site_id": 1, "ts": ts_at(40)},
    ]
    second_query = deliver(history, make_readings((30.5, 0), (59.9, 3)), live_rows)
    assert (
        second_query.recentProgress[0].stateOperators[0].numRowsDroppedByWatermark == 1
    )
    assert [get_features(hour)["n_readings"] for hour in (29, 30, 59, 60)] == [
        0,
        3,
        2,
        1,
    ]
    assert get_features(31)["pm25_lag_1"] == get_features(54)["pm25_lag_24"] == 20
    assert (get_features(60)["ground_pm25"], get_features(60)["pm25_lag_1"]) == (8, 2)
    # Hour 40 is now null, so it is deleted along with the six rows whose rolling mean includes it.
    assert tables.features.read().count() == 37 - 7


def test_lookback_starts_near_24_rows_before_change(spark, tmp_path):
    tables = SensorTables(spark, str(tmp_path))
    tables.open(
        create_df(
            spark,
            [
                row
                for site_id in range(4)
                for row in make_hourly_rows(site_id, range(3000))
            ],
        )
    )
    changes = [
        {"site_id": i, "ts": ts_at(hour)}
        for i, hour in enumerate([3000, 9000, 1500, -5, 7])
    ]
    result = records(
        compute_lookback_starts(create_df(spark, changes), tables.marks.read()),
        "site_id",
    )
    # Old lookback marks are downsampled to one per month: hour 552 is 1 April.
    assert [row["_lead_in"] for row in result] == [
        ts_at(2952),
        ts_at(2952),
        ts_at(552),
        ts_at(-5),
        ts_at(7),
    ]
    assert len(result[0]["marks"]) == 5 + 8


def test_correction_rewrites_25_rows_without_reading_existing_features(
    spark, tmp_path, deliver, monkeypatch
):
    def spy_read(table: KeyedTable, *scope):
        tables_read.add(table.folder.rpartition("/")[2])
        return original_read(table, *scope)

    original_read = KeyedTable.read
    tables_read = set()
    monkeypatch.setattr(KeyedTable, "read", spy_read)
    deliver(make_hourly_rows(1, range(200)), make_readings((100.5, 4.0)))
    assert tables_read == {"marks"}
    written_df = (
        SensorTables(spark, f"{tmp_path}/tables")
        .features.versions()
        .filter("_write > 1")
    )
    assert [row["ts"] for row in records(written_df, "ts")] == [
        ts_at(hour) for hour in range(100, 125)
    ]


def test_stream_starts_with_empty_history(spark, tmp_path, deliver):
    live_rows = [row | {"arrival_id": 1} for row in series(1, aqi=[1.0])]
    deliver([], make_readings((0.5, 4.0)), live_rows)
    (row,) = records(SensorTables(spark, f"{tmp_path}/tables").history.read())
    assert (row["ground_pm25"], row["n_readings"]) == (4, 1)

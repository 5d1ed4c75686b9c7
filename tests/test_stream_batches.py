"""Tests that streaming micro-batches avoid unnecessary reads of stored tables."""

import re

import pytest

from airweft.schemas import MEASURE_COLUMNS
from airweft.sinks.keyed_table import KeyedTable
from airweft.sources.landing import Landing
from airweft.streaming.forecasts import ForecastPublisher, get_forecast_table
from airweft.streaming.live_history import get_or_create_history_table
from airweft.streaming.scopes import build_since_scope
from tests.support import ts_at, create_df, records, series


@pytest.fixture
def history(spark, tmp_path) -> KeyedTable:
    """History table with 100 complete hourly rows for one site and one AQI value for another."""
    rows = series(1, **dict.fromkeys(MEASURE_COLUMNS, [1.0] * 100)) + series(
        2, aqi=[4.0]
    )
    return get_or_create_history_table(
        spark, f"{tmp_path}/history", create_df(spark, rows)
    )


def test_batch_loads_history_once_and_never_loads_forecasts(
    spark, history, tiny_dir, tmp_path, monkeypatch
):
    landing = Landing(spark, tiny_dir)
    original_load = KeyedTable._load
    loaded_tables = []
    registry_path = landing.path("deployed_models")
    forecasts = get_forecast_table(spark, str(tmp_path))
    publisher = ForecastPublisher(
        history, str(tmp_path), registry_path, landing.table("sites")
    )
    publisher.adopt_new_models()
    assert forecasts.read().count() == 2 * 72

    monkeypatch.setattr(
        KeyedTable,
        "_load",
        lambda *args: loaded_tables.append(args[0]) or original_load(*args),
    )
    new_row = {"arrival_id": 1, "site_id": 1, "ts": ts_at(100), "aqi": 5.0}
    null_aqi_row = {"arrival_id": 2, "site_id": 2, "ts": ts_at(0)}
    publisher.apply(create_df(spark, [new_row, null_aqi_row], "live_rows"))
    assert (loaded_tables.count(history), loaded_tables.count(forecasts)) == (1, 0)
    actual = [(row["site_id"], row["ts"]) for row in records(forecasts.read(), "step")]
    assert actual == [(1, ts_at(100 + step)) for step in range(1, 73)]


def test_large_site_filter_uses_join_instead_of_in_list(spark, history, capsys):
    start_times_df = create_df(
        spark, [{"site_id": i, "ts": ts_at(90)} for i in range(3000)]
    )
    df = history.read(build_since_scope(start_times_df, "ts"))
    df.explain("formatted")
    assert not re.search(r"INSET|In\(site_id", capsys.readouterr().out)
    assert df.count() == 10

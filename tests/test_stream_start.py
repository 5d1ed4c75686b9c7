"""Tests that bootstrapping a stream from a long history minimises shuffled data."""

import re

import numpy as np
import pytest

from airweft.models.model import Model
from airweft.sinks.keyed_table import KeyedTable
from airweft.streaming.live_history import get_or_create_history_table
from tests.support import ts_at, create_df, series


@pytest.fixture
def hours(spark):
    """500 hourly rows for one site, with a CO value only in the first row."""
    return create_df(spark, series(1, aqi=np.arange(500.0), co=[3.0] + [None] * 499))


def test_site_state_is_computed_without_shuffling_measure_columns(
    spark, hours, tmp_path, monkeypatch, capsys
):
    original_upsert = KeyedTable.upsert
    upserted_dfs = []
    monkeypatch.setattr(
        KeyedTable,
        "upsert",
        lambda *args: upserted_dfs.append(args[1]) or original_upsert(*args),
    )
    get_or_create_history_table(spark, str(tmp_path), hours)
    upserted_dfs[-1].explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        re.search(r"\bco#", columns) for columns in shuffle_inputs
    )
    state = upserted_dfs[-1].first()
    assert (state.first_ts, state.last_but_one_ts, state.aqi_at) == (
        ts_at(0),
        ts_at(498),
        ts_at(499),
    )
    assert (state.co_last, state.co_at, state.co_ever, state.so2_ever) == (
        3,
        ts_at(0),
        True,
        False,
    )

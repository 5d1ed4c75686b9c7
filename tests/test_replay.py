"""Tests and a reference implementation for rolling-origin backtests of the recursive forecast."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from airweft.queries.training import backtest_recursive_forecast
from airweft.schemas import PM25_FEATURES, PM25_LOOKBACK_WINDOWS
from tests import brute_force
from tests.support import ts_at, write_landing_tables, records


def compute_features_at(ts, history_row: dict, pm25_by_ts: dict) -> dict:
    row = dict.fromkeys(PM25_FEATURES) | history_row | {"day_of_week": ts.weekday()}
    for name, phase in (("hour", ts.hour / 24), ("month", ts.month / 12)):
        row |= {
            f"{name}_{func.__name__}": func(math.tau * phase)
            for func in (math.sin, math.cos)
        }
    for name, (min_lag, max_lag) in PM25_LOOKBACK_WINDOWS.items():
        lag_timestamps = (
            ts - timedelta(hours=lag) for lag in range(min_lag, max_lag + 1)
        )
        values = [
            pm25_by_ts[lag_ts] for lag_ts in lag_timestamps if lag_ts in pm25_by_ts
        ]
        row[name] = sum(values) / len(values) if values else None
    return row


def compute_expected_replay_metrics(history: list[dict], model: dict) -> list[list]:
    rows_by_site = defaultdict(dict)
    errors_by_key = defaultdict(list)
    for row in history:
        rows_by_site[row["site_id"]][row["ts"]] = row
    for site_id, rows in rows_by_site.items():
        observed = {ts: row["ground_pm25"] for ts, row in rows.items()}
        observed = {ts: value for ts, value in observed.items() if value is not None}
        for origin, baseline in observed.items():
            pm25_by_ts = {ts: value for ts, value in observed.items() if ts <= origin}
            for lead in range(1, 73):
                ts = origin + timedelta(hours=lead)
                pm25_by_ts[ts] = brute_force.worth(
                    model, compute_features_at(ts, rows.get(ts, {}), pm25_by_ts)
                )
                if ts in observed:
                    errors_by_key[site_id, lead].append(
                        (observed[ts] - pm25_by_ts[ts], observed[ts] - baseline)
                    )
    error_arrays = (
        (key, np.array(errors)) for key, errors in sorted(errors_by_key.items())
    )
    return [
        [
            *key,
            len(errors),
            errors[:, 0].mean(),
            abs(errors[:, 0]).mean(),
            *np.sqrt((errors**2).mean(axis=0)),
        ]
        for key, errors in error_arrays
    ]


def test_backtest_is_empty_without_model_or_history(spark, tiny_dir, tmp_path):
    table_names = "hourly_history", "deployed_models"
    tables = {name: pq.read_table(f"{tiny_dir}/{name}.parquet") for name in table_names}
    results = [
        backtest_recursive_forecast(
            spark, write_landing_tables(tmp_path / name, **tables | {name: []})
        )
        for name in table_names
    ]
    assert (
        list(map(records, results)) == [[], []]
        and results[0].dtypes == results[1].dtypes
    )

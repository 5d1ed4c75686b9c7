"""Test job outputs, input validation and reruns end to end, mostly through the CLI."""

import logging
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from airweft.cli import main
from airweft.errors import AirweftError, MissingInputError, NoUsableRowsError
from airweft.operators.features import aqi_features
from airweft.plans import inference
from airweft.plans.cold_start import run_cold_start
from airweft.queries.catalog import QUERIES
from tests.support import (
    NAN,
    ts_at,
    write_landing_tables,
    records,
    series,
)


def read_csv_export(export_dir) -> pd.DataFrame:
    return pd.concat(
        [df for df in map(pd.read_csv, export_dir.glob("*.csv")) if len(df)]
    )


def test_load_features_publishes_nothing_without_valid_rows(spark, tmp_path, caplog):
    (tmp_path / "1_1_current.csv").write_text("timestamp,aqi\n2024-03-09 00:00,n/a\n")
    assert main(["load-features", str(tmp_path), str(tmp_path / "table")], spark) == 1
    assert "No valid row remains" in caplog.text
    assert not (tmp_path / "table").exists()


@pytest.mark.parametrize(
    "name",
    [
        "aqi_features",
        "complete_rows",
        "train_horizon_models",
        "train_and_forecast_recursive",
    ],
)
def test_history_without_usable_rows_raises(spark, tmp_path, name):
    with pytest.raises(NoUsableRowsError):
        QUERIES[name](
            spark,
            write_landing_tables(tmp_path, hourly_history=series(1, aqi=[NAN, None])),
        )


@pytest.mark.parametrize(
    "name", ["fit_forest", "standardize_features", "ridge_residuals"]
)
def test_single_test_row_returns_empty_result(spark, tmp_path, name):
    data_dir = write_landing_tables(
        tmp_path, hourly_history=series(1, aqi=[*range(25)])
    )
    assert records(QUERIES[name](spark, data_dir)) == []


def test_live_reports_fall_back_to_last_published_when_history_is_missing(
    spark, tiny_dir, tmp_path
):
    now = datetime(2025, 1, 7)
    missing_dir = f"{tmp_path}/nothing"
    with pytest.raises(MissingInputError, match="no earlier reports"):
        inference.live_reports(spark, missing_dir, str(tmp_path), now)
    published = records(
        inference.publish_reports(spark, tiny_dir, str(tmp_path), now), "site_id"
    )
    actual = records(
        inference.live_reports(spark, missing_dir, str(tmp_path), now), "site_id"
    )
    assert actual == [report | {"live_state": "none"} for report in published]


def test_live_forecast_horizon_is_one_to_three_days(spark, tiny_dir, tmp_path):
    assert (
        main(["forecast", tiny_dir, "--days", "1", "--save", f"{tmp_path}/one"], spark)
        == 0
    )
    assert set(pd.read_parquet(tmp_path / "one").step) == set(range(1, 25))
    assert (
        max(row["step"] for row in records(inference.live_forecast(spark, tiny_dir, 9)))
        == 72
    )
    with pytest.raises(AirweftError):
        inference.live_forecast(spark, tiny_dir, 0)

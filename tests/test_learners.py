"""Tests for quantile binning, regression metrics and model ranking."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from airweft.models import blocks, sketch
from airweft.models.scaling import Scaler
from airweft.models.training_set import TrainingSet
from airweft.operators.evaluation import leaderboard, regression_metrics
from airweft.operators.labels import split_chronological
from tests.support import column, create_df, records, series

FEATURES = ("co", "so2", "no2")


@pytest.fixture(scope="module")
def planted(spark):
    """Three synthetic sites whose AQI is nonlinear in CO, linear in SO2 and independent of NO2."""
    rng = np.random.default_rng(9)
    rows = []
    for site_id in range(3):
        co, so2, no2, noise = rng.uniform(-1, 1, (4, 1500))
        rows += series(
            site_id,
            co=co,
            so2=so2,
            no2=no2,
            aqi=120 + 80 * abs(co) + 30 * so2 + 5 * noise,
        )
    return split_chronological(create_df(spark, rows))


def predictions(model, df) -> list[float]:
    return column(model.with_prediction(df, "predicted"), "predicted")


def test_merged_sketches_produce_accurate_quantile_bin_edges(monkeypatch):
    monkeypatch.setattr(sketch, "CAPACITY", 512)
    values = np.sort(np.random.default_rng(3).lognormal(0, 3, 120_000))
    sketches = [sketch.sketch_of(chunk) for chunk in np.split(values, 40)]
    merged = sketch.merge(sketch.merge(sketches[i::5]) for i in range(5))
    assert len(merged[0]) <= 513 and merged[1].sum() == len(values)
    edge_ranks = np.searchsorted(values, sketch.bin_edges(merged, 16)) / len(values)
    np.testing.assert_allclose(edge_ranks, np.arange(1, 17) / 16, atol=4 / 512)


def test_rare_value_gets_its_own_bin(spark):
    df = spark.range(200_000).selectExpr(
        "id AS site_id", "localtimestamp() AS ts", "double(id = 77) AS co", "0D AS aqi"
    )
    training_set = TrainingSet.of(df, ["co"], "aqi", scaler=Scaler.identity(["co"]))
    assert training_set.bin_edges(3).tolist() == [[0.5, np.inf, np.inf]]


def test_constant_labels_give_null_r2_and_ties_break_by_candidate_order(spark):
    rows = [
        {"horizon_hours": 24, "model_name": name, "actual": 0.1, "predicted": 0.3}
        for name in "ab" * 7
    ]
    schema = "horizon_hours INT, model_name STRING, actual DOUBLE, predicted DOUBLE"
    metrics_df = regression_metrics(
        create_df(spark, rows, schema), ["horizon_hours", "model_name"]
    )
    tied_df = metrics_df.withColumn("rmse", metrics_df.n_test)
    ranked = records(leaderboard(tied_df, ["b", "a"]), "rmse_rank")
    assert [(row["model_name"], row["r2"], row["is_best"]) for row in ranked] == [
        ("b", None, True),
        ("a", None, False),
    ]

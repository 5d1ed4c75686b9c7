"""Tests for the model registry, scoring, Shapley values and recursive forecasting."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airweft.errors import AirweftError, MissingInputError, ModelTooLargeError
from airweft.models import model as model_module
from airweft.models.registry import load_models, load_scaler, save_models, save_scaler
from airweft.operators.explanation import shapley_values
from airweft.operators.forecasting import forecast_recursive
from airweft.operators.horizons import score
from airweft.queries.catalog import QUERIES
from tests import brute_force
from tests.support import create_df, write_landing_tables, records, series

FEATURES = ("co", "so2", "no2", "ozone", "humidity")


@pytest.fixture
def trees():
    return brute_force.make_random_model(
        np.random.default_rng(4), FEATURES, 4, depth=7, hours=24
    )


def read_deployed_models(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/deployed_models.parquet").to_pylist()


def write_tables_with_models(data_dir: str, output_dir, models: list[dict]) -> str:
    table_names = ("hourly_history", "sites")
    tables = {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in table_names}
    return write_landing_tables(output_dir, deployed_models=models, **tables)


def test_predictions_and_shapley_values_match_brute_force(spark, tmp_path, trees):
    trees["inputs"].append({"feature": "pressure", "center": 0.0, "spread": 1.0})
    rng = np.random.default_rng(6)
    # Multiples of five often fall exactly on a split threshold after scaling.
    rows = series(
        1, **{name: rng.integers(-3, 12, 8) * 5.0 for name in (*FEATURES, "pressure")}
    )
    write_landing_tables(tmp_path, deployed_models=[trees])
    models = load_models(spark, str(tmp_path / "deployed_models.parquet"))
    predictions = records(score(create_df(spark, rows), models), "ts")
    explanations = records(
        shapley_values(create_df(spark, rows).coalesce(2), models), "ts"
    )
    for row, prediction, explanation in zip(
        rows, predictions, explanations, strict=True
    ):
        assert prediction["prediction"] == pytest.approx(
            brute_force.worth(trees, row), abs=1e-11
        )
        assert explanation["base_value"] == pytest.approx(
            brute_force.worth(trees, row, set())
        )
        assert explanation["contributions"] == pytest.approx(
            brute_force.compute_shapley_values(trees, row), abs=1e-11
        )
        assert explanation["contributions"][-1] == 0


def test_recursive_forecast_is_empty_without_pm25_model(spark, tiny_dir, tmp_path):
    assert QUERIES["forecast_recursive"](
        spark, write_tables_with_models(tiny_dir, tmp_path, [])
    ).isEmpty()


def test_saved_models_round_trip_and_overwrite_only_their_horizon(
    spark, tiny_dir, tmp_path
):
    models = load_models(spark, f"{tiny_dir}/deployed_models.parquet")
    save_models(spark, models, str(tmp_path / "models"))
    save_models(spark, {24: models[72]}, str(tmp_path / "models"))
    assert load_models(spark, str(tmp_path / "models")) == models | {24: models[72]}
    save_scaler(spark, models[24].scaler, str(tmp_path / "scaler"))
    assert load_scaler(spark, str(tmp_path / "scaler")) == models[24].scaler


def test_load_rejects_missing_duplicate_and_oversized_models(
    spark, tmp_path, trees, monkeypatch
):
    path = str(tmp_path / "deployed_models.parquet")
    with pytest.raises(MissingInputError):
        load_models(spark, path)
    write_landing_tables(tmp_path, deployed_models=[trees, trees])
    with pytest.raises(AirweftError, match="more than one model"):
        load_models(spark, path)
    write_landing_tables(tmp_path, deployed_models=[trees])
    monkeypatch.setattr(model_module, "MAX_NODES", 5)
    with pytest.raises(ModelTooLargeError):
        load_models(spark, path)

"""Tests that full-size models reach their expected accuracy on held-out data."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from airweft.queries.catalog import QUERIES
from airweft.schemas import AIR_QUALITY_COLUMNS, PM25_FEATURES
from tests import brute_force
from tests.support import stated

pytestmark = pytest.mark.slow


@pytest.fixture
def run(spark, small_dir):
    return lambda name: QUERIES[name](spark, small_dir).toArrow().to_pandas()


@pytest.fixture
def split(small_dir) -> pd.DataFrame:
    return stated("split_chronological", small_dir).to_pandas()


def compute_mean_baseline_rmse(df: pd.DataFrame) -> float:
    train_mean = df[~df.is_test].target_aqi.mean()
    return brute_force.compute_regression_metrics(
        df[df.is_test].target_aqi.to_numpy(), train_mean
    )["rmse"]


def assert_valid_model_selection(metrics: pd.DataFrame, min_r2: float) -> None:
    assert len(metrics) == 3 and (metrics.r2 >= min_r2).all()
    assert (metrics.mae <= metrics.rmse).all()
    assert (
        (metrics.n_test - metrics.n_rows / 5).abs() <= 2.5 * metrics.n_rows**0.5 + 1
    ).all()
    assert np.ptp(metrics.rmse**2 / (1 - metrics.r2)) < 1e-6
    assert metrics[metrics.is_best].rmse.tolist() == [metrics.rmse.min()]


@pytest.mark.parametrize("name", ["fit_forest", "fit_boosted"])
def test_tree_models_halve_mean_baseline_rmse(run, split, name):
    result = run(name)
    day_ahead = split[split.horizon_hours == 24]
    assert (
        len(result.merge(day_ahead[day_ahead.is_test]))
        == len(result)
        == day_ahead.is_test.sum()
    )
    rmse = brute_force.compute_regression_metrics(result.target_aqi, result.prediction)[
        "rmse"
    ]
    assert rmse < compute_mean_baseline_rmse(day_ahead) / 2


def test_pm25_network_meets_r2_threshold(run, small_dir):
    result = run("fit_pm25_network")
    test_df = result[result.is_test]
    assert len(result) == stated("pm25_features", small_dir).num_rows
    assert (
        brute_force.compute_regression_metrics(test_df.ground_pm25, test_df.prediction)[
            "r2"
        ]
        >= 0.8
    )


def test_daily_training_selects_best_model_per_horizon(run):
    by_horizon = run("train_horizon_models").groupby("horizon_hours")
    assert list(by_horizon.groups) == [24, 48, 72]
    for _, metrics in by_horizon:
        assert_valid_model_selection(metrics, min_r2=0.6)


def test_cold_start_forecast_is_close_to_latest_aqi(run, small_dir):
    result = run("backfill_train_and_forecast")
    history = stated("backfill_history", small_dir).to_pandas().dropna(subset="aqi")
    latest_aqi = history.sort_values("ts").groupby("site_id").aqi.last()
    assert len(result) == 72 * len(latest_aqi) and result.r2.min() >= 0.6
    assert result.latest_aqi.tolist() == latest_aqi[result.site_id].tolist()
    for _, group in result.groupby("horizon_hours"):
        mean_abs_diff = (group.raw_aqi - group.latest_aqi).abs().mean()
        assert mean_abs_diff < (history.aqi.mean() - group.latest_aqi).abs().mean()


def test_pm25_comparison_selects_best_model(run):
    assert_valid_model_selection(run("compare_pm25_models"), min_r2=0.8)


def test_pollutants_have_high_feature_importance_in_boosted_trees(run):
    result = run("boosted_pm25_importance")
    assert result.test_r2.min() >= 0.8
    assert result[result.feature.isin(AIR_QUALITY_COLUMNS)].importance.sum() > 0.3


def test_best_aligned_models_beat_mean_baseline(run, split):
    for horizon, group in run("train_and_forecast_aligned").groupby("horizon_hours"):
        forest_rmse = group.forest_rmse.max()
        ridge_rmse = group.ridge_rmse.max()
        assert set(group.model_name) == {
            "ridge_regression" if ridge_rmse < forest_rmse else "random_forest"
        }
        assert min(forest_rmse, ridge_rmse) < compute_mean_baseline_rmse(
            split[split.horizon_hours == horizon]
        )


def test_recursive_forecast_starts_near_last_reading(run, small_dir):
    first_step = (
        run("train_and_forecast_recursive").sort_values("ts").groupby("site_id").head(1)
    )
    history = (
        stated("history", small_dir)
        .to_pandas()[["site_id", "ts", "ground_pm25"]]
        .dropna()
    )
    joined = first_step.assign(ts=first_step.ts - pd.Timedelta(hours=1)).merge(history)
    mean_pm25 = stated("pm25_features", small_dir)["ground_pm25"].to_numpy().mean()
    last_pm25 = joined.ground_pm25
    assert (joined.raw_pm25 - last_pm25).abs().mean() < (
        mean_pm25 - last_pm25
    ).abs().mean()


def test_mean_covariate_forest_meets_r2_threshold(run):
    assert run("train_and_forecast_mean_covariates").test_r2.min() >= 0.75


def test_all_candidates_meet_r2_threshold_and_best_is_registered(run, split):
    result = run("train_all_candidates")
    assert len(result) == len(split)
    for _, group in result.groupby("horizon_hours"):
        test_df, model_names = group[group.is_test], group.columns[5:10]
        metrics = pd.DataFrame(
            {
                name: brute_force.compute_regression_metrics(
                    test_df.target_aqi, test_df[name]
                )
                for name in model_names
            }
        )
        best_model = metrics.loc["rmse"].idxmin()
        assert metrics.loc["r2"].min() >= 0.6 and set(group.model_name) == {best_model}
        assert group.rmse.unique() == pytest.approx([metrics[best_model]["rmse"]])
        np.testing.assert_allclose(group.prediction, group[best_model], atol=1e-9)


def test_boosters_meet_r2_threshold_and_leafwise_trees_are_deeper(run):
    result = run("compare_pm25_boosters")
    sizes = result.groupby("model_name")[["max_leaves", "max_depth"]].max()
    assert len(result) == 36 and result.r2.min() >= 0.8
    assert sizes.max_leaves["leafwise_boosting"] == 63
    assert (
        sizes.max_depth["leafwise_boosting"]
        > sizes.max_depth["regularised_boosting"]
        == 6
    )


def test_full_forest_is_accurate_in_sample_and_out_of_bag(run, small_dir):
    result = run("full_forest_outlook")
    features = stated("pm25_features", small_dir).to_pandas()
    df = result[~result.is_forecast].merge(features)
    n_forecast_rows = stated("future_covariates", small_dir).num_rows
    assert len(result) - n_forecast_rows == len(df) == len(features)
    assert result.raw_pm25.between(df.ground_pm25.min(), df.ground_pm25.max()).all()
    in_sample, out_of_bag, lag_baseline = (
        brute_force.compute_regression_metrics(df.ground_pm25, df[name])
        for name in ("raw_pm25", "unsampled_pm25", "pm25_lag_1")
    )
    assert out_of_bag["r2"] >= 0.8 and in_sample["mae"] < lag_baseline["mae"] / 2
    df = df[
        df.round(9).groupby(list(PM25_FEATURES)).ground_pm25.transform("nunique") == 1
    ]
    weighted_sum = (
        df.n_sampled * df.ground_pm25 + (300 - df.n_sampled) * df.unsampled_pm25
    )
    np.testing.assert_allclose(df.raw_pm25, weighted_sum / 300, atol=1e-8)

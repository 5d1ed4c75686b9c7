"""Tests that approximate profiles stay within their error bounds and report exact counts."""

import numpy as np
import pandas as pd
import pytest

from airweft.operators import profiling
from airweft.queries.profiling import pooled_iqr_approx, reading_quantiles_approx
from tests.support import create_df, records, series


def assert_approx_quantile(
    values: np.ndarray, estimate: float, probability: float
) -> None:
    assert estimate in values
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_approx_reading_quartiles_are_within_rank_error(spark, small_dir):
    readings = pd.read_parquet(f"{small_dir}/sensor_readings.parquet")
    by_site = readings[np.isfinite(readings.ground_pm25)].groupby("site_id").ground_pm25
    result = records(reading_quantiles_approx(spark, small_dir))
    assert len(result) == by_site.ngroups
    for row in result:
        values = by_site.get_group(row["site_id"])
        expected = [len(values), values.mean(), values.min(), values.max()]
        actual = [
            row[name] for name in ("n_values", "mean_value", "min_value", "max_value")
        ]
        assert actual == pytest.approx(expected, rel=1e-12)
        for name, probability in profiling.QUARTILES.items():
            assert_approx_quantile(values.to_numpy(), row[name], probability)


def test_pooled_iqr_omits_all_null_measures(spark):
    result = records(profiling.pooled_iqr_approx(create_df(spark, series(1, co=[1.0]))))
    assert [row["measure"] for row in result] == ["co"]


def test_pooled_null_profile_can_filter_to_measures_with_nulls(spark):
    df = create_df(
        spark, series(1, co=[1, None], so2=[1, 1]) + series(2, co=[1, 1], so2=[1, 1])
    )
    result = records(profiling.null_profile(df, ["co", "so2"], by=[], only_gaps=True))
    assert result == [
        {"measure": "co", "n_missing": 1, "n_valid": 3, "missing_percent": 25.0}
    ]

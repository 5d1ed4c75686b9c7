"""Tests for saving, loading, scoring and explaining a user-supplied MLlib regressor."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.regression import LinearRegression
from airweft.models.mllib import MLlibRegressor
from airweft.models.registry import load_models, save_models
from airweft.models.training_set import TrainingSet
from airweft.operators.features import aqi_features
from airweft.operators.labels import horizon_targets, split_random
from airweft.plans.training import run_training
from tests.support import START_TS, column, create_df, series


def test_quadratic_pipeline_contributions_match_shapley_values(spark, tmp_path):
    co, so2, no2 = np.mgrid[-2:3, -2:3, -1:2].reshape(3, -1) * 1.0
    df = create_df(
        spark, series(1, co=co, so2=so2, no2=no2, aqi=9 + co * no2 + so2**2 + 3 * co)
    )
    expansion = PolynomialExpansion(inputCol="features", outputCol="ozone")
    learner = MLlibRegressor(
        Pipeline(stages=[expansion, LinearRegression(featuresCol="ozone")])
    )
    fitted_model = learner.fit(TrainingSet.of(df, ["co", "so2", "no2"], "aqi"))
    save_models(spark, {24: fitted_model}, str(tmp_path))
    model = load_models(spark, str(tmp_path))[24]
    expected = np.column_stack([3 * co + co * no2 / 2, so2**2, co * no2 / 2])
    actual = column(model.with_contributions(df, "parts"), "parts")
    np.testing.assert_allclose(actual, expected, atol=1e-8)
    assert model.base_value == pytest.approx(9)
    assert column(
        model.with_prediction(create_df(spark, series(1, so2=[2.0])), "y"), "y"
    ) == [pytest.approx(13)]

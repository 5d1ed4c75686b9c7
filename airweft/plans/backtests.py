"""Backtests for model retraining, forecast alerts and recursive forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from airweft.functions import aqi
from airweft.functions.scalars import round_half_even
from airweft.functions.times import add_hours
from airweft.models.model import Model, Models
from airweft.models.ridge import Ridge, joined_prediction
from airweft.operators.evaluation import error_aggregates, regression_metrics
from airweft.operators.frames import with_expressions, project, aggregate_by
from airweft.operators.horizons import score
from airweft.operators.labels import horizon_targets
from airweft.operators.recursive import replay_errors
from airweft.operators.series import fits_broadcast
from airweft.schemas import AQI_FEATURES, FORECAST_HOURS, KEY_COLUMNS
from airweft.session import checkpoint, materialize


def backtest_retraining(features_df: DataFrame, ridge: Ridge = Ridge()) -> DataFrame:
    """Compute walk-forward errors per horizon and date, training ridge only on earlier labels.

    All models are fitted in a single pass: each day is aggregated to its moments, and a day's model
    is fitted from the cumulative moments of all earlier days. ``last_value_rmse`` is the error of a
    persistence baseline that predicts the current AQI.
    """
    labelled_df = materialize(horizon_targets(features_df))
    train_df = with_expressions(labelled_df, _day="unix_date(date(target_ts))")
    test_df = with_expressions(labelled_df, _day="unix_date(date(ts))")
    model_keys = ["horizon_hours", "_day"]
    models_df = checkpoint(
        ridge.fit_earlier(
            train_df, test_df.select(model_keys).distinct(), AQI_FEATURES, "target_aqi"
        )
    )
    if fits_broadcast(
        features_df.sparkSession, models_df.count(), 3 * len(AQI_FEATURES) + 2
    ):
        models_df = broadcast(models_df)
    scored_df = project(
        test_df.join(models_df, model_keys),
        "horizon_hours",
        "n_train",
        test_date="date(ts)",
        actual="target_aqi",
        predicted=f"greatest({joined_prediction(AQI_FEATURES)}, 0D)",
        last_value="greatest(aqi, 0D)",
    )
    baseline_rmse = error_aggregates(predicted="last_value")["rmse"]
    group_cols = ["horizon_hours", "test_date", "n_train"]
    return regression_metrics(
        scored_df, group_cols, last_value_rmse=baseline_rmse
    ).drop("mape")


def backtest_alerts(
    features_df: DataFrame, history_df: DataFrame, models: Models
) -> DataFrame:
    """Evaluate forecast alerts against the observed AQI at the target time, per site and horizon."""
    forecasts_df = project(
        score(features_df, models),
        "site_id",
        "horizon_hours",
        ts=add_hours("ts", "horizon_hours"),
        forecast=round_half_even("greatest(prediction, 0D)", 1),
    )
    actuals_df = history_df.filter("aqi IS NOT NULL").selectExpr(*KEY_COLUMNS, "aqi")
    predicted_alert = aqi.raises_alert("forecast")
    actual_alert = aqi.raises_alert("aqi")
    counts_df = aggregate_by(
        forecasts_df.join(actuals_df, list(KEY_COLUMNS)),
        ["site_id", "horizon_hours"],
        n_pairs="count(*)",
        hits=f"count_if({predicted_alert} AND {actual_alert})",
        misses=f"count_if(NOT {predicted_alert} AND {actual_alert})",
        false_alarms=f"count_if({predicted_alert} AND NOT {actual_alert})",
        quiet_hours=f"count_if(NOT {predicted_alert} AND NOT {actual_alert})",
        severity_matches=f"count_if({aqi.severity('forecast')} = {aqi.severity('aqi')})",
    )
    return with_expressions(
        counts_df,
        hit_rate="try_divide(hits, hits + misses)",
        false_alarm_ratio="try_divide(false_alarms, hits + false_alarms)",
    )


def backtest_recursive(
    history_df: DataFrame, model: Model, hours: int = FORECAST_HOURS
) -> DataFrame:
    """Compute errors per site and ``lead_hours`` for recursive forecasts from every measured hour.

    Forecasts use observed weather. ``last_value_rmse`` is the error of a persistence baseline that
    predicts the value measured at the forecast origin. ``history_df`` may contain exact duplicates.
    """
    return aggregate_by(
        replay_errors(history_df, model, hours),
        ["site_id", "lead_hours"],
        n_pairs="sum(pairs)",
        mean_error="sum(error) / sum(pairs)",
        mae="sum(absolute_error) / sum(pairs)",
        rmse="sqrt(sum(squared_error) / sum(pairs))",
        last_value_rmse="sqrt(sum(squared_change) / sum(pairs))",
    )

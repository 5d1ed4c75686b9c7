"""Four strategies for hourly per-site forecasts, plus forecast summaries."""

from pyspark.sql import DataFrame

from airweft.functions import aqi
from airweft.functions.scalars import double, round_half_even, text
from airweft.functions.times import add_hours
from airweft.models.model import Models, Predictor
from airweft.operators import recursive
from airweft.operators.cleaning import drop_incomplete
from airweft.operators.clock import last_hours, latest_rows, trailing_window
from airweft.operators.features import with_calendar, with_cycles
from airweft.operators.frames import with_expressions, project, aggregate_by
from airweft.operators.horizons import by_horizon, score
from airweft.schemas import (
    CALENDAR_FEATURES,
    FORECAST_HOURS,
    KEY_COLUMNS,
    PM25_MAX_LOOKBACK,
)

FORECAST_SCHEMA = """
    site_id BIGINT, step INT, ts TIMESTAMP_NTZ, horizon_hours INT,
    predicted_aqi DOUBLE, predicted_pm25 DOUBLE, category STRING
"""

# Each model covers the 24 hourly steps ending at its horizon.
_HORIZON_STEPS_EXPR = "explode(sequence(horizon_hours - 23, horizon_hours))"


def forecast_latest(features: DataFrame, models: Models) -> DataFrame:
    """Forecast from each site's latest row only, giving a constant value per forecast day."""
    return _format_forecast(
        with_expressions(score(latest_rows(features), models), step=_HORIZON_STEPS_EXPR)
    )


def forecast_with_sources(features: DataFrame, models: Models) -> DataFrame:
    """Like ``forecast_latest``, adding ``latest_aqi``, ``model_name`` and unclamped ``raw_aqi``."""
    model_names = {hours: text(model.name) for hours, model in models.items()}
    steps_df = with_expressions(
        score(latest_rows(features), models, keep=(*KEY_COLUMNS, "aqi")),
        step=_HORIZON_STEPS_EXPR,
        latest_aqi="aqi",
        model_name=by_horizon(model_names, "STRING"),
        raw_aqi="prediction",
    )
    return _format_forecast(steps_df, "latest_aqi", "model_name", "raw_aqi")


def forecast_aligned(features: DataFrame, models: Models) -> DataFrame:
    """Forecast each hour individually, using the row exactly one horizon earlier.

    If that row is missing, fall back to the site's latest AQI and set ``used_fallback`` to true.
    """
    scored_df = score(
        trailing_window(features, inclusive=False), models, keep=(*KEY_COLUMNS, "aqi")
    )
    per_horizon_df = aggregate_by(
        scored_df,
        ["site_id", "horizon_hours"],
        latest_aqi="max_by(aqi, ts)",
        by_origin="map_from_entries(collect_list(struct(ts, prediction)))",
        ts="max(ts)",
    )
    lookup_expr = (
        f"try_element_at(by_origin, {add_hours('ts', 'step - horizon_hours')})"
    )
    steps_df = with_expressions(
        with_expressions(per_horizon_df, step=_HORIZON_STEPS_EXPR),
        prediction=f"coalesce({lookup_expr}, latest_aqi)",
        used_fallback=f"{lookup_expr} IS NULL",
    )
    return _format_forecast(steps_df, "used_fallback", clamped="NOT used_fallback")


def forecast_recursive(
    covariates: DataFrame, history: DataFrame, model: Predictor
) -> DataFrame:
    """Predict PM2.5 recursively for each covariate hour, feeding predictions into later lags.

    The covariates must start after the site's history ends. Lags are time-based, rolling means
    skip missing hours, and missing features are imputed with the model's centering value.
    """
    lookback_df = last_hours(
        history.selectExpr(*KEY_COLUMNS, "ground_pm25"), PM25_MAX_LOOKBACK
    )
    seed_df = lookback_df.filter("ground_pm25 IS NOT NULL").distinct()
    predictions_df = recursive.walk_ahead(
        with_cycles(with_calendar(covariates)), seed_df, model
    )
    aqi_df = with_expressions(
        predictions_df,
        predicted_pm25=round_half_even("raw_pm25", 1),
        predicted_aqi=aqi.composite_aqi("raw_pm25", "modeled_pm10"),
    )
    return with_expressions(aqi_df, category=aqi.category("predicted_aqi"))


def forecast_mean_covariates(
    history: DataFrame, model: Predictor, hours: int = FORECAST_HOURS
) -> DataFrame:
    """Predict PM2.5 with each measure fixed at its site mean, so only calendar features vary."""
    measures = [name for name in model.features if name not in CALENDAR_FEATURES]
    means_df = aggregate_by(
        history,
        ["site_id"],
        _end="max(ts)",
        **{name: f"avg({name})" for name in measures},
    )
    steps_df = with_expressions(
        drop_incomplete(means_df, measures), step=f"explode(sequence(1, {hours}))"
    )
    future_df = with_calendar(with_expressions(steps_df, ts=add_hours("_end", "step")))
    input_df = future_df.selectExpr("site_id", "step", "ts", *model.features)
    return model.with_prediction(input_df, "predicted_pm25").select(
        *input_df.columns, "predicted_pm25"
    )


def daily_summary(forecast: DataFrame) -> DataFrame:
    """Return the mean, maximum and minimum forecast AQI per site and UTC date.

    Values are scaled to integer tenths before averaging, so the sum is exact in any row order.
    """
    return aggregate_by(
        project(
            forecast, "site_id", aqi="double(predicted_aqi)", forecast_date="date(ts)"
        ),
        ["site_id", "forecast_date"],
        n_hours="count(*)",
        avg_aqi="rint(avg(rint(aqi * 10))) / 10",
        max_aqi="max(aqi)",
        min_aqi="min(aqi)",
    )


def checkpoints(
    forecast: DataFrame, explanations: DataFrame, models: Models
) -> DataFrame:
    """Return the last hour of each forecast day with its model name, RMSE and ``drivers``."""
    model_names = {hours: text(model.name) for hours, model in models.items()}
    rmse_by_horizon = {
        h: double(model.rmse) for h, model in models.items() if model.rmse is not None
    }
    return project(
        forecast.filter("step = horizon_hours").join(
            explanations, ["site_id", "horizon_hours"]
        ),
        "site_id",
        "horizon_hours",
        day_label="concat('Day ', horizon_hours div 24)",
        ts="ts",
        predicted_aqi="predicted_aqi",
        predicted_pm25="predicted_pm25",
        model_name=by_horizon(model_names, "STRING"),
        rmse_aqi=round_half_even(by_horizon(rmse_by_horizon, "DOUBLE"), 1),
        drivers="drivers",
    )


def join_provider_forecast(
    forecast: DataFrame, provider_forecast: DataFrame
) -> DataFrame:
    """Left join the provider's AQI on site and timestamp, and compute the ``difference``."""
    return project(
        forecast.join(
            project(provider_forecast, *KEY_COLUMNS, provider_aqi="aqi"),
            list(KEY_COLUMNS),
            "left",
        ),
        "site_id",
        "step",
        "ts",
        "predicted_aqi",
        "category",
        "provider_aqi",
        provider_category=aqi.category("provider_aqi"),
        difference="predicted_aqi - provider_aqi",
    )


def _format_forecast(
    steps_df: DataFrame, *extra_columns: str, clamped: str = "true"
) -> DataFrame:
    """Convert a ``prediction`` for each step after ``ts`` to the forecast output schema.

    The AQI models do not predict PM2.5, so half the AQI is used as a rough approximation.
    """
    return project(
        with_expressions(
            steps_df, value=f"if({clamped}, greatest(prediction, 0D), prediction)"
        ),
        "site_id",
        "step",
        ts=add_hours("ts", "step"),
        horizon_hours="horizon_hours",
        predicted_aqi=round_half_even("value", 1),
        predicted_pm25=round_half_even("value / 2", 2),
        category=aqi.category("value"),
        **{name: name for name in extra_columns},
    )

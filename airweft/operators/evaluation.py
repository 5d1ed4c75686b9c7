"""Prediction error metrics and ranking of candidate models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from airweft.functions.scalars import array, double, struct, text
from airweft.functions.times import seconds_between
from airweft.operators.frames import (
    with_expressions,
    project,
    explode_structs,
    aggregate_by,
)
from airweft.schemas import KEY_COLUMNS

# Lower bound on the MAPE denominator, to avoid division by zero.
_MAPE_FLOOR = double(1e-6)
_MICROS_PER_DAY = 24 * 3600 * 1_000_000


def error_aggregates(
    actual: str = "actual", predicted: str = "predicted"
) -> dict[str, str]:
    """Return aggregate expressions for bias, MAE and RMSE, keyed by output column name."""
    error = f"({actual} - {predicted})"
    return {
        "mean_error": f"avg({error})",
        "mae": f"avg(abs({error}))",
        "rmse": f"sqrt(avg({error} * {error}))",
    }


def unpivot_predictions(
    df: DataFrame,
    label: str,
    predictions: Mapping[str, Column],
    id_columns: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Return one row per input row and model, with ``model_name``, ``actual`` and ``predicted``."""
    wide_df = df.withColumns(
        {f"_by_{i}": prediction for i, prediction in enumerate(predictions.values())}
    )
    prediction_structs = (
        struct(model_name=text(name), actual=label, predicted=f"_by_{i}")
        for i, name in enumerate(predictions)
    )
    return explode_structs(wide_df, id_columns, prediction_structs)


def regression_metrics(
    scored_df: DataFrame, by: Sequence[str] = ("model_name",), **extra_aggregates: str
) -> DataFrame:
    """Compute ``n_test``, MAE, RMSE, R-squared, MAPE (%) and any ``extra_aggregates`` per group.

    R-squared is null if all labels are equal.
    """
    error_exprs = error_aggregates()
    unexplained_ratio = (
        "try_divide(avg((actual - predicted) * (actual - predicted)), var_pop(actual))"
    )
    return aggregate_by(
        scored_df,
        by,
        n_test="count(*)",
        mae=error_exprs["mae"],
        rmse=error_exprs["rmse"],
        r2=f"if(min(actual) < max(actual), 1 - {unexplained_ratio}, NULL)",
        mape=f"100 * avg(abs(actual - predicted) / greatest(actual, {_MAPE_FLOOR}))",
        **extra_aggregates,
    )


def leaderboard(metrics_df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Add ``rmse_rank`` within each horizon and ``is_best``. Ties go to the earlier candidate."""
    tiebreaker = f"array_position({array(map(text, candidates))}, model_name)"
    rank_expr = (
        f"row_number() OVER (PARTITION BY horizon_hours ORDER BY rmse, {tiebreaker})"
    )
    return with_expressions(
        with_expressions(metrics_df, rmse_rank=rank_expr), is_best="rmse_rank = 1"
    )


def with_residuals(scored_df: DataFrame, by: str) -> DataFrame:
    """Add each row's ``residual`` and the combined range of actual and predicted values per model.

    ``by`` is the column that identifies the model. Ranges come from a map lookup because joining on
    such a low-cardinality key would send all of a model's rows to one task.
    """
    ranges_df = aggregate_by(
        scored_df,
        [by],
        span=struct(
            range_min="least(min(actual), min(predicted))",
            range_max="greatest(max(actual), max(predicted))",
        ),
    )
    lookup_df = aggregate_by(
        ranges_df, [], spans=f"map_from_entries(collect_list(struct({by}, span)))"
    )
    return project(
        scored_df.withColumn("_spans", lookup_df.scalar()),
        *scored_df.columns,
        residual="actual - predicted",
        range_min=f"_spans[{by}].range_min",
        range_max=f"_spans[{by}].range_max",
    )


def ground_vs_modeled(df: DataFrame) -> DataFrame:
    """Compute per-site error metrics of modeled PM2.5 against sensor means for the same hours."""
    return aggregate_by(
        df.filter(
            "n_readings > 0 AND sensor_pm25 IS NOT NULL AND modeled_pm25 IS NOT NULL"
        ),
        ["site_id"],
        n_hours="count(*)",
        mean_sensor="avg(sensor_pm25)",
        mean_modeled="avg(modeled_pm25)",
        **error_aggregates("sensor_pm25", "modeled_pm25"),
    )


def provider_accuracy(
    hourly_forecasts_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Compute the provider's AQI forecast errors per site and lead time in days, rounded up."""
    lead_micros = f"bigint({seconds_between('fetched_at', 'ts')} * 1000000)"
    forecasts_df = project(
        hourly_forecasts_df.filter("aqi IS NOT NULL AND ts > fetched_at"),
        *KEY_COLUMNS,
        predicted="aqi",
        lead_day=f"int(({lead_micros} - 1) div {_MICROS_PER_DAY} + 1)",
    )
    observed_df = project(
        history_df.filter("aqi IS NOT NULL"), *KEY_COLUMNS, actual="aqi"
    )
    joined_df = forecasts_df.join(observed_df, list(KEY_COLUMNS))
    return aggregate_by(
        joined_df, ["site_id", "lead_day"], n_pairs="count(*)", **error_aggregates()
    )

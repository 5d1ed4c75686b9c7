"""Feature tables for training and scoring the AQI and PM2.5 models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airweft.functions.times import calendar_features, cyclical_features
from airweft.operators.cleaning import drop_incomplete, impute_median
from airweft.operators.frames import with_expressions
from airweft.operators.series import (
    change_rate,
    fill_gaps,
    lag,
    rolling_mean,
    with_row_windows,
)
from airweft.schemas import (
    AQI_FEATURES,
    FILLED_MEASURE_COLUMNS,
    KEY_COLUMNS,
    PM25_FEATURES,
    PM25_LOOKBACK_WINDOWS,
)


def with_calendar(df: DataFrame) -> DataFrame:
    """Add calendar features derived from ``ts``, overwriting any that already exist."""
    return with_expressions(df, **calendar_features())


def with_cycles(df: DataFrame) -> DataFrame:
    """Add sine and cosine encodings of the hour and month."""
    return with_expressions(df, **cyclical_features())


def aqi_features(history: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the key, ``aqi``, the 17 features and ``keep`` columns for each hour with an AQI.

    ``history`` has one row per site and hour. Rows with a null AQI are dropped last, so their
    measures are still used to fill later hours and they still count as the previous row. Lag and
    change rate only use earlier rows, except that the lag falls back to the row's own AQI when
    there is no previous value.
    """
    lagged_df = with_row_windows(
        fill_gaps(history, FILLED_MEASURE_COLUMNS),
        aqi_lag_1=lag("aqi").otherwise("aqi"),
        aqi_change_rate=change_rate("aqi").otherwise("0D"),
    )
    labelled_df = with_calendar(lagged_df.filter("aqi IS NOT NULL"))
    return labelled_df.selectExpr(*KEY_COLUMNS, "aqi", *AQI_FEATURES, *keep)


def pm25_features(history: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the key, ``ground_pm25``, the 13 features and ``keep`` columns for each hour.

    Rows with a missing label or feature are dropped rather than imputed.
    """
    rolling_exprs = {
        name: rolling_mean("ground_pm25", *bounds)
        for name, bounds in PM25_LOOKBACK_WINDOWS.items()
    }
    features_df = with_cycles(with_calendar(with_row_windows(history, **rolling_exprs)))
    columns = ["ground_pm25", *PM25_FEATURES]
    required_columns = [
        name for name in columns if name in history.columns or name in rolling_exprs
    ]
    return drop_incomplete(features_df, required_columns).selectExpr(
        *KEY_COLUMNS, *columns, *keep
    )


def same_hour_features(history: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the key, ``ground_pm25`` and the given same-hour measures and calendar features.

    Missing labels are imputed with the site median; rows that are still incomplete are dropped.
    """
    columns = ["ground_pm25", *features]
    labelled_df = with_calendar(impute_median(history, ["ground_pm25"]))
    return drop_incomplete(labelled_df, columns).selectExpr(*KEY_COLUMNS, *columns)

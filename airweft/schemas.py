"""Column names and schemas shared by all tables.

Hourly tables are keyed by ``site_id`` and ``ts``, a timezone-naive UTC timestamp. A missing measure
is always null: NaN and infinite values are converted to null on ingestion.
"""

from collections.abc import Iterable

KEY_COLUMNS = ("site_id", "ts")

WEATHER_COLUMNS = ("temperature", "humidity", "wind_speed", "pressure", "rainfall")
AIR_QUALITY_COLUMNS = (
    "modeled_pm25",
    "modeled_pm10",
    "ozone",
    "no2",
    "nitric_oxide",
    "so2",
    "co",
    "aqi",
)
MEASURE_COLUMNS = (*WEATHER_COLUMNS, *AIR_QUALITY_COLUMNS, "ground_pm25")
LIVE_MEASURE_COLUMNS = tuple(
    measure for measure in MEASURE_COLUMNS if measure != "rainfall"
)

# Measures forecast by a provider, which the PM2.5 models treat as exogenous inputs.
COVARIATES = (
    "temperature",
    "humidity",
    "wind_speed",
    "pressure",
    "modeled_pm25",
    "modeled_pm10",
)

CALENDAR_FEATURES = ("hour", "day", "day_of_week", "week_of_year", "month")

# AQI forecast horizons in hours: one model is trained per forecast day.
HORIZONS = (24, 48, 72)
FORECAST_HOURS = 72
# PM2.5 models predict one hour ahead from the preceding hours.
PM25_HORIZON = 1

# AQI model features, in model input order, mapped to their display names in reports.
DISPLAY_NAMES = {
    "nitric_oxide": "Nitric Oxide (NO)",
    "temperature": "Temperature",
    "humidity": "Humidity",
    "aqi_change_rate": "AQI Change Rate",
    "so2": "Sulfur Dioxide (SO₂)",
    "co": "Carbon Monoxide (CO)",
    "modeled_pm10": "PM10",
    "day_of_week": "Day of Week",
    "month": "Month",
    "pressure": "Pressure",
    "no2": "Nitrogen Dioxide (NO₂)",
    "ozone": "Ozone (O₃)",
    "hour": "Hour of Day",
    "week_of_year": "Week of Year",
    "modeled_pm25": "PM2.5",
    "day": "Day",
    "aqi_lag_1": "Current AQI",
}
AQI_FEATURES = tuple(DISPLAY_NAMES)

# Only measures used as AQI features are gap-filled; the label is never imputed.
FILLED_MEASURE_COLUMNS = tuple(
    measure for measure in MEASURE_COLUMNS if measure in AQI_FEATURES
)

# PM2.5 model features, in model input order.
PM25_FEATURES = (
    "temperature",
    "humidity",
    "wind_speed",
    "pressure",
    "hour_sin",
    "hour_cos",
    "month_sin",
    "month_cos",
    "day_of_week",
    "pm25_lag_1",
    "pm25_lag_24",
    "pm25_roll_mean_3",
    "pm25_roll_mean_6",
)

# The window that each PM2.5 lag or rolling-mean feature averages over, as (min lag, max lag).
PM25_LOOKBACK_WINDOWS = {
    "pm25_lag_1": (1, 1),
    "pm25_lag_24": (24, 24),
    "pm25_roll_mean_3": (1, 3),
    "pm25_roll_mean_6": (1, 6),
}
PM25_MAX_LOOKBACK = max(max_lag for _, max_lag in PM25_LOOKBACK_WINDOWS.values())


def double_columns_ddl(columns: Iterable[str]) -> str:
    """Return a DDL string that declares each of ``columns`` as DOUBLE."""
    return ", ".join(f"{name} DOUBLE" for name in columns)


KEY_SCHEMA = "site_id BIGINT, ts TIMESTAMP_NTZ"
HISTORY_SCHEMA = f"{KEY_SCHEMA}, {double_columns_ddl(MEASURE_COLUMNS)}"
FEATURE_SCHEMA = f"{KEY_SCHEMA}, aqi DOUBLE, " + ", ".join(
    f"{feature} {'INT' if feature in CALENDAR_FEATURES else 'DOUBLE'}"
    for feature in AQI_FEATURES
)
_MODEL_FIELDS = """
    horizon_hours BIGINT, model_name STRING, rmse DOUBLE, intercept DOUBLE,
    inputs ARRAY<STRUCT<feature: STRING, display_name: STRING, center: DOUBLE, spread: DOUBLE,
                        coefficient: DOUBLE, importance: DOUBLE>>"""
_NODE_FIELDS = """
    tree: INT, node: INT, feature: STRING, threshold: DOUBLE,
    left_node: INT, right_node: INT, leaf_value: DOUBLE, cover: DOUBLE"""
MODEL_SCHEMA = f"{_MODEL_FIELDS}, nodes ARRAY<STRUCT<{_NODE_FIELDS}>>"
# The registry also stores each split's gain and an MLlib model's path within the registry directory.
REGISTRY_SCHEMA = f"""
    {_MODEL_FIELDS}, nodes ARRAY<STRUCT<{_NODE_FIELDS}, gain: DOUBLE>>, mllib_path STRING"""

"""Parsing of the second provider's paired weather and pollution API responses."""

from pyspark.sql import DataFrame

from airweft.functions.documents import parse_json_body
from airweft.functions.scalars import text
from airweft.operators.frames import with_expressions, project
from airweft.schemas import double_columns_ddl

# Labels for the provider's AQI levels.
AQI_LEVEL_NAMES = {1: "Good", 2: "Fair", 3: "Moderate", 4: "Poor", 5: "Very Poor"}

# Maps output column names to the provider's pollutant field names.
POLLUTANT_FIELDS = {
    "pm25": "pm2_5",
    "pm10": "pm10",
    "co": "co",
    "no2": "no2",
    "ozone": "o3",
    "so2": "so2",
    "nh3": "nh3",
}

WEATHER_RESPONSE_SCHEMA = """
    name STRING, sys STRUCT<country: STRING>,
    main STRUCT<temp: DOUBLE, feels_like: DOUBLE, humidity: DOUBLE, pressure: DOUBLE>,
    wind STRUCT<speed: DOUBLE>, weather ARRAY<STRUCT<description: STRING>>
"""
POLLUTION_RESPONSE_SCHEMA = f"""
    list ARRAY<STRUCT<main: STRUCT<aqi: DOUBLE>,
                      components: STRUCT<{double_columns_ddl(POLLUTANT_FIELDS.values())}>>>
"""


def decode_conditions(payloads_df: DataFrame) -> DataFrame:
    """Parse one row of current conditions per fetch. A malformed body nulls only its own columns."""
    parsed_df = with_expressions(
        payloads_df,
        sky=parse_json_body("weather_body", WEATHER_RESPONSE_SCHEMA),
        air=f"get({parse_json_body('pollution_body', POLLUTION_RESPONSE_SCHEMA)}.list, 0)",
    )
    when_clauses = " ".join(
        f"WHEN {level} THEN {text(name)}" for level, name in AQI_LEVEL_NAMES.items()
    )
    return project(
        parsed_df,
        "fetch_id",
        "site_id",
        place_name="sky.name",
        country_code="sky.sys.country",
        temperature="sky.main.temp",
        feels_like="sky.main.feels_like",
        humidity="sky.main.humidity",
        pressure="sky.main.pressure",
        wind_speed="sky.wind.speed",
        conditions="initcap(get(sky.weather, 0).description)",
        aqi_level="if(air.main.aqi = rint(air.main.aqi), try_cast(air.main.aqi AS INT), NULL)",
        level_name=f"CASE air.main.aqi {when_clauses} ELSE 'Unknown' END",
        **{name: f"air.components.{field}" for name, field in POLLUTANT_FIELDS.items()},
    )

"""Test edge cases of the scalar SQL expressions."""

from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from airweft.functions import aqi, times
from airweft.functions.documents import parse_json_body, nullify_non_finite
from airweft.functions.geo import haversine_distance_m
from airweft.functions.scalars import double, finite_or_null, round_half_even, text
from tests.support import INF, NAN, create_df, records


def evaluate_expr(
    spark, expression: str, values: list, data_type: str = "DOUBLE"
) -> list:
    df = create_df(
        spark, [{"n": n, "x": x} for n, x in enumerate(values)], f"n INT, x {data_type}"
    )
    return [row["y"] for row in records(df.selectExpr("n", f"{expression} AS y"), "n")]


def assert_expr_results(
    spark, expression: str, cases: dict, data_type: str = "DOUBLE"
) -> None:
    assert (
        dict(zip(cases, evaluate_expr(spark, expression, list(cases), data_type)))
        == cases
    )


def test_finite_or_null_nullifies_nan_and_infinities(spark):
    assert_expr_results(
        spark,
        finite_or_null("x"),
        {NAN: None, INF: None, -INF: None, None: None, -999.0: -999.0},
    )


def test_rounding_uses_scaled_binary_value(spark):
    assert_expr_results(
        spark, round_half_even("x", 1), {100.25: 100.2, 100.35: 100.4, -0.25: -0.2}
    )
    assert_expr_results(spark, round_half_even("x", 2), {1.015: 1.01, 0.125: 0.12})


@pytest.mark.parametrize(
    "value", ["it's", "a\\'b\\", "${spark.master}", "SO₂\n\t%_\\%", None]
)
def test_string_literals_round_trip(spark, value):
    assert evaluate_expr(spark, text(value), [0.0]) == [value]


@pytest.mark.parametrize("value", [0.1 + 0.2, -1e-300, 1e22])
def test_double_literals_preserve_full_precision(spark, value):
    assert evaluate_expr(spark, f"x - {double(value)}", [0.0]) == [-value]


def test_sub_indices_follow_breakpoint_bands(spark):
    pm25_cases = {
        -1: None,
        0: 0,
        12.0: 50,
        12.05: None,
        12.1: 51,
        100: 174,
        600: 500,
        None: None,
    }
    assert_expr_results(spark, aqi.sub_index("x", aqi.PM25_BANDS), pm25_cases)
    assert_expr_results(
        spark, aqi.sub_index("x", aqi.PM10_BANDS), {54.5: None, 100: 73, 604: 500}
    )


def test_truncation_closes_gaps_between_bands(spark):
    cases = {-1: None, 12.05: 50, 35.45: 100, 100: 174, 600: 500}
    assert_expr_results(spark, aqi.sub_index("x", aqi.PM25_BANDS, truncate=True), cases)


def test_composite_aqi_is_max_non_null_sub_index(spark):
    assert_expr_results(
        spark, aqi.composite_aqi("x", "100D"), {100: 174, 12.05: 73, 1: 73}
    )
    assert_expr_results(spark, aqi.composite_aqi("x", "x"), {None: None})


def test_mean_pm25_index_tolerates_float_error_at_band_boundaries(spark):
    assert_expr_results(
        spark,
        aqi.mean_pm25_index("x"),
        {35.400000000000006: 100, 35.49999999999999: 101},
    )


def test_categories_and_severities_have_inclusive_upper_bounds(spark):
    label_expr = f"concat_ws('/', {aqi.category('x')}, {aqi.severity('x')})"
    cases = {
        None: "Unknown",
        -99: "Good",
        50: "Good",
        50.1: "Moderate",
        100: "Moderate",
        100.1: "Unhealthy for Sensitive Groups/warning",
        150.1: "Unhealthy/warning",
        200: "Unhealthy/warning",
        300: "Very Unhealthy/high",
        500: "Hazardous/severe",
        500.1: "Hazardous/critical",
    }
    assert_expr_results(spark, label_expr, cases)


def test_alert_message_rounds_value_without_changing_category(spark):
    cases = {
        100: None,
        150.04: "AQI alert: Unhealthy conditions detected (AQI = 150.0).",
        1234.25: "AQI alert: Hazardous conditions detected (AQI = 1234.2).",
    }
    assert_expr_results(spark, aqi.alert_message("x"), cases)


def test_parses_iso_timestamps_to_utc(spark):
    expected_ts = datetime(2024, 3, 10, 2, 30)
    valid = ["2024-03-10 02:30", "2024-03-10T02:30:00Z", "2024-03-10T08:15+05:45"]
    valid += ["2024-03-09T23:00:00.000-0330", "2024-03-10T04:30:00+02"]
    invalid = [
        "",
        "2024-03-10Z",
        "2024-02-30 00:00",
        "2024-03-10 24:00",
        "2024-03-10 02:30+25:00",
    ]
    cases = dict.fromkeys(valid, expected_ts) | dict.fromkeys([*invalid, None])
    cases["2024-03-10"] = datetime(2024, 3, 10)
    assert_expr_results(spark, times.parse_utc_timestamp("x"), cases, "STRING")


def test_dst_gaps_and_overlaps_use_earlier_offset(spark):
    cases = {
        "2024-03-31 02:30:00": datetime(2024, 3, 31, 1, 30),
        "2024-10-27 02:30:00": datetime(2024, 10, 27, 0, 30),
        "2024-10-27 02:30:00Z": datetime(2024, 10, 27, 2, 30),
    }
    assert_expr_results(
        spark, times.parse_utc_timestamp("x", zone="'Europe/Vienna'"), cases, "STRING"
    )


def test_floor_hour_ignores_session_dst_and_handles_pre_epoch_timestamps(spark):
    cases = {
        datetime(2024, 3, 10, 2, 59, 59, 999999): datetime(2024, 3, 10, 2),
        datetime(1969, 12, 31, 23, 30): datetime(1969, 12, 31, 23),
    }
    assert_expr_results(spark, times.floor_hour("x"), cases, "TIMESTAMP_NTZ")


def test_calendar_uses_iso_weeks_that_start_on_monday(spark):
    features_expr = (
        f"concat_ws(' ', {', '.join(times.calendar_features('x').values())})"
    )
    cases = {
        datetime(2024, 12, 30, 5): "5 30 0 1 12",
        datetime(2023, 1, 1): "0 1 6 52 1",
    }
    assert_expr_results(spark, features_expr, cases, "TIMESTAMP_NTZ")


def test_haversine_distance_across_antimeridian(spark):
    actual = evaluate_expr(
        spark, haversine_distance_m("0D", "179.5D", "0D", "x"), [-179.5, 178.5]
    )
    assert actual == pytest.approx([111194.93] * 2)


def test_json_type_mismatch_becomes_null_without_shifting_elements(spark):
    parse_expr = parse_json_body("x", "a ARRAY<DOUBLE>, b STRUCT<c: DOUBLE>")
    actual = evaluate_expr(
        spark, parse_expr, ['{"b": 1, "a": [0.1, "2", true, [3], null, 4e0]}'], "STRING"
    )
    assert (actual[0]["a"], actual[0]["b"]) == (
        [0.1, None, None, None, None, 4.0],
        {"c": None},
    )


def test_malformed_json_yields_null_fields(spark):
    # The malformed bodies are synthetic test data.
    body = '{"a": [1, 2], "b": {"c": 3}, "d": "four"}'
    malformed = [body[:length] for length in range(len(body))]
    malformed += [
        body.replace('"', "'"),
        body.replace("3", "NaN"),
        f"{body}<html>",
        f"[{body}]",
        None,
    ]
    parse_expr = parse_json_body("x", "a ARRAY<DOUBLE>, b STRUCT<c: DOUBLE>")
    assert_expr_results(
        spark,
        f"{parse_expr}.a",
        dict.fromkeys(malformed) | {f" {body}\r\n": [1, 2]},
        "STRING",
    )


def test_nullify_non_finite_handles_nested_types(spark):
    schema = StructType.fromDDL(
        "a ARRAY<STRUCT<b: MAP<STRING, ARRAY<DOUBLE>>>>, c FLOAT"
    )
    value = {"a": [{"b": {"k": [1.0, NAN, -INF]}}, None], "c": INF}
    actual = evaluate_expr(
        spark, nullify_non_finite("x", schema), [value, None], schema.simpleString()
    )
    assert actual == [{"a": [{"b": [("k", [1.0, None, None])]}, None], "c": None}, None]

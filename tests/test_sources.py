"""Tests for source decoders and readers, using synthetic valid and malformed payloads."""

import json
import logging
from datetime import date

import pytest
from airweft.queries.catalog import QUERIES
from airweft.sources.hourly_replies import AIR_FEED, WEATHER_FEED
from airweft.sources.landing import Landing
from airweft.sources.quality import report_issues
from airweft.sources.sensor_pages import (
    decode_locations,
    decode_measurements,
    get_sensors_by_parameter,
)
from airweft.sources.stations import decode_station_feeds
from tests.support import ts_at, column, create_df, records


def replies(spark, *bodies):
    rows = [
        {
            "payload_id": i,
            "site_id": 1,
            "body": json.dumps(body) if type(body) is dict else body,
        }
        for i, body in enumerate(bodies)
    ]
    return create_df(spark, rows, "air_payloads")


def test_hourly_arrays_are_zipped_and_converted_to_utc(spark):
    hourly = {
        "time": ["2024-03-09T06:00", "junk", "2024-03-09T05:00", "2024-03-09T06:00"],
        "temperature_2m": [1, 2, 3, 4, 5],
        "precipitation": [6, 7, 8],
    }
    decoded_df = WEATHER_FEED.decode(
        replies(spark, {"utc_offset_seconds": 18000, "hourly": hourly})
    )
    result = records(
        decoded_df.select("ts", "temperature", "rainfall", "pressure"), "ts"
    )
    assert [tuple(row.values()) for row in result] == [
        (ts_at(0), 3, 8, None),
        (ts_at(1), 4, None, None),
    ]


def test_decode_newest_uses_latest_payload_with_valid_timestamps(spark):
    def make_payload(time, aqi):
        return {"hourly": {"time": [time], "us_aqi": [aqi]}}

    payloads_df = replies(
        spark,
        *map(make_payload, ["2024-03-09T00:00", "2024-03-09T01:00", ""], [1, 2, 3]),
    )
    assert column(AIR_FEED.decode_newest(payloads_df), "aqi") == [2]


def test_invalid_payloads_are_counted_by_reason_and_logged(spark, caplog):
    payloads_df = replies(
        spark, None, " ", "<html>", '{"hourly": {"time": []', {"error": True}
    )
    with caplog.at_level(logging.WARNING, "airweft"):
        counts = report_issues(AIR_FEED.unusable(payloads_df.union(payloads_df)))
    assert {problem: count for (_, problem), count in counts.items()} == {
        "empty body": 2,
        "not a JSON object": 2,
        "no hourly.time array": 1,
    }
    assert "no hourly.time array (1 in all; see id 4)" in caplog.text


def test_payload_must_be_a_single_valid_json_document(spark):
    template = '{"hourly": {"time": ["2024-03-09T00:00", "2024-03-09T01:00"], "us_aqi": [1, %s]}}'
    suffixes = [
        "{}",
        " <html> }",
        "}",
        "]",
        ",{}",
        ",",
        "]}",
        ',"a":{}',
        '],"closed":true}',
    ]
    malformed = [
        template % value + suffix for value in (2, '"x"') for suffix in suffixes
    ] + [template % "NaN"]
    payloads_df = replies(spark, *malformed, f" {template % 2}\r\n")
    assert column(AIR_FEED.decode(payloads_df), "aqi") == [1, 2]
    assert report_issues(AIR_FEED.unusable(payloads_df)) == {
        ("air_payloads", "not a JSON object"): len(malformed)
    }


def test_duplicate_json_key_and_invalid_element_do_not_drop_rows(spark):
    times = '"time": ["2024-03-09T00:00", "2024-03-09T01:00", "2024-03-09T02:00"]'
    payloads_df = replies(
        spark, f'{{"a": 1, "a": 2, "hourly": {{{times}, "us_aqi": [1, "2", 3]}}}}'
    )
    assert column(AIR_FEED.decode(payloads_df), "aqi") == [1, None, 3]
    assert records(AIR_FEED.unusable(payloads_df)) == []


def test_payloads_without_valid_timestamps_are_reported(spark):
    payloads_df = replies(
        spark, {"hourly": {"time": []}}, {"hourly": {"time": ["junk", None]}}
    )
    issues = records(AIR_FEED.unusable(payloads_df), "id")
    assert [row["problem"] for row in issues] == ["empty array", "no valid time"]


def test_every_payload_and_page_is_either_decoded_or_reported(spark, awkward_dir):
    issues = records(QUERIES["unusable_replies"](spark, awkward_dir))
    for table, decoder, key in (
        ("weather_payloads", "decode_weather_hours", "payload_id"),
        ("air_payloads", "decode_air_hours", "payload_id"),
        ("measurement_pages", "decode_measurements", "page_id"),
    ):
        source_ids = {
            row[key] for row in records(Landing(spark, awkward_dir).table(table))
        }
        decoded_ids = {
            row[key] for row in records(QUERIES[decoder](spark, awkward_dir))
        }
        assert {
            row["id"] for row in issues if row["source"] == table
        } == source_ids - decoded_ids


def test_sensors_are_filtered_by_parameter(spark):
    names = ["o3", "O3", "pm25"]
    sensors = [{"id": i, "parameter": {"name": name}} for i, name in enumerate(names)]
    body = json.dumps({"results": [{"id": 5, "sensors": sensors}]})
    locations_df = decode_locations(
        create_df(spark, [{"page_id": 1, "body": body}], "location_pages")
    )
    (sensor,) = records(get_sensors_by_parameter(locations_df, "o3"))
    assert (sensor["sensor_id"], sensor["location_name"]) == (0, "Unknown Location")


def test_measurements_keep_zero_values_and_date_range_is_inclusive(spark):
    timestamps = [
        "02-29T23:59:59",
        "03-01T00:00:00",
        "03-02T23:59:59",
        "03-03T00:00:00",
    ]
    measurements = [
        {"value": 0, "period": {"datetimeFrom": {"utc": f"2024-{ts}Z"}}}
        for ts in timestamps
    ]
    pages_df = create_df(
        spark, [{"body": json.dumps({"results": measurements})}], "measurement_pages"
    )
    result = records(
        decode_measurements(pages_df, date(2024, 3, 1), date(2024, 3, 2)), "ts"
    )
    assert [(row["entry_number"], row["ground_pm25"]) for row in result] == [
        (2, 0),
        (3, 0),
    ]


def test_failed_station_feed_preserves_error_message(spark):
    bodies = [
        '{"status": "error", "data": "Over quota"}',
        '{"status": "error", "data": 7}',
        "<p>",
    ]
    bodies += [
        '{"status": "ok", "data": {"aqi": 5}}}',
        '{"status": "error", "data": "x"}{}',
    ]
    feeds_df = create_df(
        spark,
        [{"feed_id": i, "body": body} for i, body in enumerate(bodies)],
        "station_feeds",
    )
    result = records(decode_station_feeds(feeds_df), "feed_id")
    assert [row["error_text"] for row in result] == ["Over quota", *["unreadable"] * 4]
    assert {(row["is_ok"], row["dominant"]) for row in result} == {(False, None)}

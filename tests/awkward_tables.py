"""Edge-case test rows. All data, including the malformed API responses, is synthetic."""

import json
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from airweft.schemas import MEASURE_COLUMNS
from airweft.sources.landing import TABLE_SCHEMAS
from tests.support import (
    INF,
    NAN,
    create_arrow_table,
    ts_at,
    write_landing_tables,
    series,
)

LARGE_ID = 2**62
(
    GAPPY,
    NO_AQI,
    ONE_ROW,
    CONSTANT,
    HALF_HOURLY,
    PAUSED,
    ONLY_LIVE,
    DATE_LINE,
    POLE,
) = range(LARGE_ID, LARGE_ID + 9)
NEGATIVE_ID = -7


def write_edge_case_tables(base_dir: str, output_dir: Path) -> str:
    """Copy the landing tables from ``base_dir`` to ``output_dir``, adding the edge-case rows."""
    edge_case_rows = {
        "sites": _make_sites(),
        "hourly_history": _make_history(),
        "live_rows": _make_live_rows(),
        "history_files": _make_history_files(),
        "sensor_readings": _make_readings(),
        "weather_payloads": _make_payloads("temperature_2m", "surface_pressure"),
        "air_payloads": _make_payloads("pm10", "us_aqi"),
        "location_pages": _make_location_pages(),
        "measurement_pages": _make_measurement_pages(),
        "station_feeds": _make_station_feeds(),
        "condition_payloads": _make_conditions(),
        "deployed_models": [],
    }
    tables = {}
    for name, rows in edge_case_rows.items():
        edge_case_table = create_arrow_table(rows, TABLE_SCHEMAS[name])
        base_table = pq.read_table(f"{base_dir}/{name}.parquet").cast(
            edge_case_table.schema
        )
        tables[name] = pa.concat_tables([edge_case_table, base_table])
    return write_landing_tables(output_dir, **tables)


def _make_sites() -> list[dict]:
    sites = [
        (GAPPY, ' a,"b"\r\nc\\ ', 48.2, 16.4, "Europe/Vienna"),
        (NO_AQI, "", NAN, 3.0, "+05:00"),
        (ONE_ROW, "#\rЖ\n", 91.0, 0.0, "europe/vienna"),
        (CONSTANT, '""', None, None, None),
        (DATE_LINE, "east", 10.0, 179.99, "Pacific/Fiji"),
        (POLE, "north", 89.95, 20.0, "UTC"),
    ]
    columns = ("site_id", "site_name", "latitude", "longitude", "time_zone")
    return [dict(zip(columns, site)) for site in sites]


def _make_history() -> list[dict]:
    rng = np.random.default_rng(5)

    def make_noisy_rows(site_id: int, hours) -> list[dict]:
        special_values = [None, None, NAN, INF, -INF, 0.0, -999.0]
        return [
            {"site_id": site_id, "ts": ts_at(float(hour))}
            | {
                name: (
                    special_values[rng.integers(7)]
                    if rng.random() < 0.15
                    else round(rng.uniform(0, 620), 2)
                )
                for name in MEASURE_COLUMNS
            }
            for hour in hours
        ]

    aqi_boundaries = [
        0,
        50,
        50.1,
        100,
        100.04,
        100.25,
        150,
        200,
        200.1,
        300,
        500,
        500.1,
        12345.65,
        0.4,
    ]
    pm_boundaries = [
        -1,
        0,
        12.0,
        12.05,
        12.1,
        35.4,
        54.5,
        55.5,
        100,
        154,
        500.4,
        500.5,
        604,
        605,
    ]
    row_after_gap = {
        "site_id": PAUSED,
        "ts": ts_at(9000),
        "so2": 3.0,
        "modeled_pm25": 7.0,
    }
    rows = [
        *make_noisy_rows(GAPPY, np.flatnonzero(rng.random(400) < 0.8)),
        *make_noisy_rows(HALF_HOURLY, np.arange(0, 70, 0.5)),
        *(
            row | {"so2": None}
            for row in make_noisy_rows(PAUSED, [*range(30), 2000, 5000, 8000])
        ),
        {"site_id": PAUSED, "ts": ts_at(8500), "aqi": -99.0, "ground_pm25": 0.0},
        row_after_gap,
        row_after_gap | {"ts": ts_at(9001), "so2": 4.0},
        *series(NO_AQI, aqi=[None, NAN, INF], temperature=[1.0, None, 3.0]),
        *series(ONE_ROW, aqi=[120.0], rainfall=[2.0]),
        *series(CONSTANT, **dict.fromkeys(MEASURE_COLUMNS, [0.1] * 26)),
        *series(
            NEGATIVE_ID,
            aqi=aqi_boundaries,
            ground_pm25=pm_boundaries,
            modeled_pm10=pm_boundaries,
        ),
    ]
    return rows + rows[::3] + rows[-1:] * 40


def _make_live_rows() -> list[dict]:
    arrivals = [
        (ONE_ROW, 5, 180.0),
        (ONE_ROW, 5, NAN),
        (ONE_ROW, 0, None),
        (NO_AQI, 7, 501.0),
        (CONSTANT, 30, 130.0),
        (CONSTANT, 3, 99.0),
        (GAPPY, 1, INF),
        (ONLY_LIVE, 0, 100.01),
        (NEGATIVE_ID, 13, 250.0),
    ]
    rows = [
        {
            "arrival_id": LARGE_ID + i,
            "site_id": site_id,
            "ts": ts_at(hour),
            "arrived_at": ts_at(50 - i),
        }
        | {"aqi": aqi, "ozone": float(i)}
        for i, (site_id, hour, aqi) in enumerate(arrivals)
    ]
    return rows + rows[::2]


def _make_history_files() -> list[dict]:
    clean_csv = "timestamp,aqi\n2024-03-09 00:00,1\n"
    dirty_csv = (
        'note, aqi ,"timestamp",co,AQI\r\n'
        '"two\r\nlines, ""quoted""", 1e2 ,2024-03-10T02:30+05:30,"7",9,surplus\r\n'
        "\r\n"
        ",0x10,2024-03-10 02:00:00Z,1e999\r\n"
        ",5d,2024-03-10 03:00,.5\r\n"
        ",4,2024-02-30 03:00,1\r\n"
        ",4,2024-03-10 04:00,1\r\n"
        ",-5.,2024-03-10T03:00-01:00"
    )
    files = [
        (GAPPY, "legacy.csv", clean_csv),
        (GAPPY, "backfilled.csv", clean_csv),
        (GAPPY, "backfilled.csv", dirty_csv),
        (NO_AQI, "legacy.csv", "timestamp,co\n2024-03-09 00:00,1"),
        (ONE_ROW, "current.csv", ""),
        (ONE_ROW, "legacy.csv", clean_csv),
        (CONSTANT, "../Current.csv", clean_csv),
        (PAUSED, "current.csv", "aqi\n5\n"),
        (NEGATIVE_ID, "current.csv", clean_csv),
    ]
    return [
        {
            "file_id": LARGE_ID + i,
            "site_id": site_id,
            "file_name": name,
            "csv_text": text,
        }
        for i, (site_id, name, text) in enumerate(files)
    ]


def _make_readings() -> list[dict]:
    readings = [
        (ts_at(0.2), 10.0),
        (ts_at(1) - timedelta(microseconds=1), 20.0),
        (ts_at(26.5), 35.45),
        (ts_at(27), 600.0),
        (ts_at(28), -5.0),
        (ts_at(3000), 35.5),
        (ts_at(4000), NAN),
        (None, 3.0),
    ]
    rows = [
        {"site_id": GAPPY, "ts": ts, "ground_pm25": value} for ts, value in readings
    ]
    rows += [{"site_id": NO_AQI, "ground_pm25": value} for value in (None, NAN, INF)]
    return [
        row | {"sensor_id": LARGE_ID, "received_at": ts_at(0)}
        for row in rows + rows[1::2]
    ]


def _make_payloads(first_field: str, second_field: str) -> list[dict]:
    def make_response(hours, utc_offset, **arrays) -> str:
        times = [
            f"{ts_at(hour):%Y-%m-%dT%H:%M}" if isinstance(hour, int) else hour
            for hour in hours
        ]
        return json.dumps(
            {"utc_offset_seconds": utc_offset, "hourly": {"time": times, **arrays}}
        )

    times = [
        80,
        None,
        "soon",
        78,
        80,
        "2024-03-10T02:00",
        "2024-03-12 09:00",
        79,
        84,
        103,
    ]
    full_body = make_response(
        times,
        19800,
        **{first_field: [1, 2, 3, "4", 5.5, True, 7, {}], second_field: [*range(12)]},
    )
    bodies = [
        make_response(range(20, 120), None, **{first_field: [*range(100)]}),
        full_body,
        full_body[:-2],
        make_response(["never"], 0),
        '{"hourly": {"time": "2024-03-10T02:00"}}',
        '{"hourly": []}',
        "[]",
        None,
    ]
    rows = [
        {
            "site_id": site_id,
            "request_kind": kind,
            "body": body,
            "fetched_at": ts_at(72.75),
        }
        for site_id, site_bodies in (
            (HALF_HOURLY, bodies),
            (CONSTANT, bodies[:1]),
            (DATE_LINE, bodies[:1]),
        )
        for kind in ("archive", "current", "forecast", "Forecast")
        for body in site_bodies
    ]
    rows = [row | {"payload_id": LARGE_ID + i} for i, row in enumerate(rows)]
    return rows + rows[::2]


def _make_location_pages() -> list[dict]:
    def make_location(location_id, latitude, longitude, *sensor_ids, name=None) -> dict:
        return {
            "id": location_id,
            "name": name,
            "coordinates": {"latitude": latitude, "longitude": longitude},
            "sensors": [
                {"id": sensor_id, "parameter": {"name": "pm25"}}
                for sensor_id in sensor_ids
            ],
        }

    pages = [
        [
            make_location(LARGE_ID, 0, 0, 1),
            *(make_location(LARGE_ID + i, 48.2, 16.41) for i in range(20, 5, -1)),
        ],
        [
            make_location(LARGE_ID, 1, 1),
            make_location(
                LARGE_ID, 10.0, -179.95, LARGE_ID, LARGE_ID, None, name=" west "
            ),
            make_location(LARGE_ID + 1, 10.01, 180, LARGE_ID, LARGE_ID + 1),
            make_location(LARGE_ID + 2, 89.9, -160.0, name=""),
            make_location(LARGE_ID + 3, 90.01, 20.0, LARGE_ID + 3),
            make_location(None, 10.0, 179.99, LARGE_ID + 4),
            None,
        ],
    ]
    return [
        {
            "page_id": LARGE_ID + i,
            "fetched_at": ts_at(0),
            "body": json.dumps({"results": results}),
        }
        for i, results in enumerate(pages)
    ] * 2


def _make_measurement_pages() -> list[dict]:
    measurements = [
        ("2024-03-10T02:30:00Z", 12.0),
        ("2024-03-10T08:10:00+05:30", 12.1),
        ("2024-03-10T03:00:00", 0),
        ("2024-03-10T04:00:00.250Z", -3),
        ("2024-03-10T05:00:00Z", "high"),
        ("2024-01-01T00:30:00+01:00", 1),
        ("2024-03-11T23:59:59Z", 700),
        ("2024-03-12T00:00:00Z", 2),
        (None, 3),
    ]
    results = [
        {"value": value, "period": {"datetimeFrom": {"utc": ts}}}
        for ts, value in measurements
    ]
    page = {
        "page_number": 1,
        "fetched_at": ts_at(80),
        "body": json.dumps({"results": [5, *results]}),
    }
    return [
        page | {"page_id": LARGE_ID + i, "sensor_id": LARGE_ID + i % 2}
        for i in (0, 1, 2, 2)
    ]


def _make_station_feeds() -> list[dict]:
    timestamps = [
        "2024-03-31 02:30:00",
        "2024-10-27 02:30:00",
        "2024-10-27T03:30:00",
        "2024-10-27T02:30:00Z",
        "2024-10-27 02:30:00-03:30",
        "2024-10-27 02:30",
        None,
    ]
    responses = [{"status": "ok", "data": {"time": {"s": ts}}} for ts in timestamps]
    responses += [
        {
            "status": "ok",
            "data": {"aqi": "-", "iaqi": {"pm25": {"v": 0}, "o3": 5, "t": None}},
        },
        {"status": "OK", "data": "shouting"},
        {"status": "error", "data": {"iaqi": {"pm25": {"v": 9}}}},
        {"status": "error", "data": 404},
    ]
    bodies = [
        '{"status": "ok", "data": "resting"}',
        *map(json.dumps, responses),
        '{"status": "ok"',
    ]
    return [
        {"feed_id": LARGE_ID + 100 * i + j, "site_id": site_id, "body": body}
        | {"fetched_at": ts_at(72) + timedelta(microseconds=500)}
        for i, site_id in enumerate((GAPPY, NO_AQI, ONE_ROW, HALF_HOURLY))
        for j, body in enumerate(bodies)
    ]


def _make_conditions() -> list[dict]:
    weather = {
        "main": {"temp": "warm", "humidity": 5},
        "weather": [{"description": "éPAIS  s-m"}],
    }
    return [
        {"fetch_id": LARGE_ID + i, "site_id": GAPPY, "fetched_at": ts_at(0)}
        | {
            "weather_body": json.dumps(weather),
            "pollution_body": json.dumps({"list": entries}),
        }
        for i, entries in enumerate(
            ([], [{"main": {"aqi": 6}}], [None], [{"main": {"aqi": "-"}}])
        )
    ]

"""Test that streaming output matches batch output, including after restarts, replays and redelivery."""

import json
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from airweft.cli import main
from airweft.models.registry import load_models, save_models
from airweft.operators.features import aqi_features
from airweft.operators.labels import horizon_targets, split_chronological
from airweft.plans.training import fit_horizon_ridges
from airweft.queries.streams import stream_model_updates
from airweft.schemas import MEASURE_COLUMNS
from airweft.sinks.alert_log import AlertLog
from airweft.sources.landing import Landing
from airweft.streaming import scopes
from airweft.streaming.file_stream import replay_as_stream
from airweft.streaming.forecasts import ForecastPublisher, get_forecast_table
from airweft.streaming.hourly_means import get_hourly_means_table
from airweft.streaming.live_history import get_or_create_history_table, upsert_live_rows
from airweft.streaming.reply_ingest import get_decoded_hours_table
from tests.support import (
    assert_same_rows,
    ts_at,
    create_df,
    read_json_documents,
    write_landing_tables,
    records,
    series,
    stated,
)


@pytest.fixture
def run_interrupted(spark, awkward_dir, tmp_path):
    """Return a function that streams a table in two runs, simulating a crash before the first commits."""

    def run(stream_name: str, table_name: str, redeliver: bool = True) -> str:
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        first, second = (
            table.take(list(range(start, len(table), 2))) for start in (1, 0)
        )
        paths = [str(tmp_path / name) for name in ("source", "output", "progress")]
        command = ["stream", stream_name, *paths, "--input", awkward_dir]
        write_landing_tables(tmp_path / "source", first=first)
        assert main(command, spark) == 0
        for commit_file in (tmp_path / "progress" / "commits").iterdir():
            commit_file.unlink()
        write_landing_tables(
            tmp_path / "source", second=second, again=first[: 50 if redeliver else 0]
        )
        assert main(command, spark) == 0
        return paths[1]

    return run


def test_hourly_means_match_batch(spark, awkward_dir, run_interrupted):
    output_dir = run_interrupted("hourly-means", "sensor_readings", redeliver=False)
    expected = stated("hourly_means", awkward_dir)
    assert_same_rows(
        get_hourly_means_table(spark, output_dir).read().select(expected.column_names),
        expected,
    )


def test_alerts_are_written_exactly_once(spark, awkward_dir, run_interrupted):
    output_dir = run_interrupted("alerts", "live_rows")
    expected = stated("stream_live_alerts", awkward_dir)
    assert_same_rows(AlertLog(spark, output_dir).read(), expected)
    assert pq.read_table(output_dir).num_rows == expected.num_rows


def test_decoded_payloads_match_batch(spark, awkward_dir, run_interrupted):
    output_dir = run_interrupted("air", "air_payloads")
    assert_same_rows(
        get_decoded_hours_table(spark, output_dir).read(),
        stated("stream_air_ingest", awkward_dir),
    )


def test_model_update_deletes_forecasts_for_removed_horizons(spark, tiny_dir, tmp_path):
    history = get_or_create_history_table(
        spark, f"{tmp_path}/history", create_df(spark, series(1, aqi=[5.0, 6.0]))
    )
    landing = Landing(spark, tiny_dir)
    subset_registry = f"{tmp_path}/registry"
    deployed_registry = landing.path("deployed_models")
    save_models(spark, load_models(spark, deployed_registry, [24]), subset_registry)
    for registry, is_new in (
        (deployed_registry, True),
        (subset_registry, True),
        (subset_registry, False),
    ):
        publisher = ForecastPublisher(
            history, str(tmp_path), registry, landing.table("sites")
        )
        assert publisher.adopt_new_models() == is_new
    (report,) = read_json_documents(tmp_path / "reports")
    assert get_forecast_table(spark, str(tmp_path)).read().count() == 24
    assert len(report["forecast_hourly"]) == 24


def test_hourly_means_reject_mismatched_checkpoint(spark, tmp_path, caplog):
    write_landing_tables(
        tmp_path / "source", sensor_readings=series(1, ground_pm25=[10.0])
    )
    command = ["stream", "hourly-means", f"{tmp_path}/source", f"{tmp_path}/means"]
    assert [
        main([*command, f"{tmp_path}/{checkpoint}"], spark) for checkpoint in "aba"
    ] == [0, 1, 0]
    assert "belongs to another checkpoint" in caplog.text
    assert [
        row["n_readings"]
        for row in records(get_hourly_means_table(spark, command[-1]).read())
    ] == [1]


def test_replay_delivers_all_rows_across_micro_batches(spark, tmp_path):
    source_df = create_df(spark, [{"arrival_id": n} for n in range(100)], "live_rows")
    stream = replay_as_stream(source_df, str(tmp_path))
    batch_sizes = []
    stream_df = stream.read(spark, "live_rows")
    stream.start(
        stream_df, lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 100


@pytest.mark.parametrize("many_sites", [False, True])
def test_upsert_reads_only_required_lookback(
    spark, tmp_path, monkeypatch, cut_series_above, many_sites
):
    if many_sites:
        monkeypatch.setattr(scopes, "MAX_LISTED_SITES", 0)
        cut_series_above(10**6)
    measures = dict.fromkeys(MEASURE_COLUMNS, [1.0] * 100)
    history_rows = series(1, **measures) + series(2, **measures | {"co": [None] * 100})
    history = get_or_create_history_table(
        spark, str(tmp_path), create_df(spark, history_rows + series(3, **measures))
    )
    live_rows = [
        {"arrival_id": n, "site_id": n, "ts": ts_at(100), "aqi": 5.0, "co": 7.0}
        for n in (1, 2)
    ]
    change = upsert_live_rows(history, create_df(spark, live_rows, "live_rows"))

    def count_by_site(df) -> dict:
        return dict(df.groupBy("site_id").count().collect())

    # Site 2's first non-null CO value backfills all of its earlier hours.
    assert count_by_site(change.history) == {1: 25, 2: 101}
    assert count_by_site(change.affected(change.history)) == {1: 1, 2: 101}


def test_stale_or_all_null_measure_does_not_extend_lookback(spark, tmp_path):
    measures = dict.fromkeys(MEASURE_COLUMNS, [1.0] * 100)
    history_rows = series(1, **measures | {"co": [None] * 100})
    history_rows += series(2, **measures | {"co": [3.0, 4.0] + [None] * 98})
    history = get_or_create_history_table(
        spark, str(tmp_path), create_df(spark, history_rows)
    )
    for hour in (100, 101):
        live_rows = [
            {"arrival_id": hour, "site_id": n, "ts": ts_at(hour), "aqi": 5.0}
            for n in (1, 2)
        ]
        change = upsert_live_rows(history, create_df(spark, live_rows, "live_rows"))
        features = records(change.affected(aqi_features(change.history)), "site_id")
        assert [row["co"] for row in features] == [
            0,
            4,
        ] and change.history.count() == 51


def test_large_batch_scans_old_partitions_only_for_late_data(spark, tmp_path, capsys):
    history_rows = [
        {"site_id": n, "ts": ts_at(24 * day)}
        for n in range(300)
        for day in (-60, -30, 0, 1)
    ]
    history = get_or_create_history_table(
        spark, str(tmp_path), create_df(spark, history_rows)
    )
    start_times_df = create_df(
        spark, [{"site_id": n, "ts": ts_at(-800 if n == 7 else 5)} for n in range(300)]
    )
    scoped_df = history.read(scopes.build_since_scope(start_times_df, "ts"))
    scoped_df.explain("formatted")
    plan = capsys.readouterr().out
    scans = re.findall(r"PartitionFilters: .*>= (\d+).*\nPushedFilters: (.*)", plan)
    assert [
        (month, "site_id,7" in pushed_filters) for month, pushed_filters in scans
    ] == [
        ("202403", False),
        ("202402", True),
    ]
    assert scoped_df.count() == 302


def test_site_filters_are_pushed_down_per_partition_range_with_many_late_sites(
    spark, tmp_path, capsys
):
    history_rows = [
        {"site_id": n, "ts": ts_at(24 * day)}
        for n in range(1000)
        for day in (-60, -30, 0, 1)
    ]
    history = get_or_create_history_table(
        spark, str(tmp_path), create_df(spark, history_rows)
    )
    start_days = [-60] * 250 + [-30] * 300 + [1] * 400
    start_times_df = create_df(
        spark,
        [{"site_id": n, "ts": ts_at(24 * day)} for n, day in enumerate(start_days)],
    )
    scoped_df = history.read(scopes.build_since_scope(start_times_df, "ts"))
    scoped_df.explain("formatted")
    filter_pattern = r"PartitionFilters: .*?>= (\d+)(?:.*<= (\d+))?.*\nPushedFilters: .*site_id, (\[.*?\])"
    scans = re.findall(filter_pattern, capsys.readouterr().out)
    assert [
        (start_month, end_month, sorted(json.loads(site_ids)))
        for start_month, end_month, site_ids in scans
    ] == [
        ("202403", "", [*range(950)]),
        ("202402", "202403", [*range(550)]),
        ("202401", "202402", [*range(250)]),
    ]
    assert scoped_df.count() == 250 * 4 + 300 * 3 + 400


def test_trim_evaluates_window_once_for_multi_month_scope(spark, capsys):
    history_rows = [
        {"site_id": n, "ts": ts_at(24 * day)}
        for n in range(900)
        for day in (-60, -30, 0)
    ]
    windowed_df = create_df(spark, history_rows).selectExpr(
        "*", "count(*) OVER (PARTITION BY site_id) AS n_rows"
    )
    start_times = [{"site_id": n, "ts": ts_at(-720 * (n % 3))} for n in range(750)]
    scope = scopes.build_since_scope(create_df(spark, start_times), "ts")
    trimmed_df = scope.trim(windowed_df)
    trimmed_df.explain("formatted")
    assert len(re.findall(r"^\(\d+\) Window$", capsys.readouterr().out, re.M)) == 1
    assert trimmed_df.count() == 250 * (1 + 2 + 3)
    assert_same_rows(trimmed_df, scope(windowed_df))


def test_upsert_after_long_gap_reads_only_last_two_rows(spark, tmp_path):
    history_rows = series(
        1, **dict.fromkeys(MEASURE_COLUMNS, [float(hour) for hour in range(100)])
    )
    history = get_or_create_history_table(
        spark, str(tmp_path), create_df(spark, history_rows)
    )
    for hour, expected in ((2000, (99, 1, 99)), (4000, (5, -94, 99))):
        live_rows = [{"arrival_id": hour, "site_id": 1, "ts": ts_at(hour), "aqi": 5.0}]
        change = upsert_live_rows(history, create_df(spark, live_rows, "live_rows"))
        (row,) = records(change.affected(aqi_features(change.history)))
        assert (row["aqi_lag_1"], row["aqi_change_rate"], row["co"]) == expected
        assert change.history.count() == 3

"""Scalability tests for physical plans, skew detection and scratch paths."""

import re
from types import SimpleNamespace

import pytest

from airweft.errors import AirweftError
from airweft.operators.layout import compute_layout
from airweft.queries.catalog import QUERIES
from airweft.session import make_scratch_path, get_shared_dir
from tests.support import ts_at, create_df


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain_query(name: str) -> str:
        QUERIES[name](spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def count(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.M))


@pytest.mark.parametrize(
    "name",
    [
        "aqi_features",
        "pm25_features",
        "split_random",
        "clock_lags",
        "clock_targets",
        "null_profile",
        "correlation_matrix",
        "pm25_histogram",
        "sensor_aqi_alerts",
        "decode_air_hours",
    ],
)
def test_plan_has_one_shuffle_at_most_one_sort_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert count(plan, "Exchange") == 1 and count(plan, "Sort") <= 1
    assert not re.search("Python|InArrow|SinglePartition|Join|Cartesian", plan)


def test_splitting_long_series_adds_no_wide_row_shuffle(
    spark, plan_of, cut_series_above
):
    cut_series_above(400)
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan_of("aqi_features"), re.M
    )
    # One exchange shuffles all rows. The other shuffles only long series, for the block summaries.
    assert (
        len([columns for columns in shuffle_inputs if " temperature#" in columns]) <= 2
    )


@pytest.mark.parametrize(
    ("name", "scans"), [("clock_targets", 1), ("latest_snapshot", 2)]
)
def test_plan_has_no_redundant_history_scans(plan_of, name, scans):
    assert count(plan_of(name), "Scan parquet") == scans


def test_outlier_timestamp_does_not_mask_duplicate_key_skew(spark, cut_series_above):
    cut_series_above(100)
    rows = [{"site_id": 1, "ts": ts_at(hour)} for hour in [0] * 500 + [10**6]]
    assert compute_layout(create_df(spark, rows)).crowded


def test_tree_models_share_one_arrow_udf_evaluation(plan_of):
    plan = plan_of("score_history")
    assert (count(plan, "ArrowEvalPython"), count(plan, "Exchange")) == (1, 1)


@pytest.mark.parametrize(
    "name", ["horizon_targets", "history_alerts", "trend_stats", "clock_lags"]
)
def test_unused_columns_are_pruned(plan_of, name):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == {"site_id", "ts", "aqi"}


def test_request_kind_filter_is_pushed_down_and_each_body_is_parsed_once(plan_of):
    plan = plan_of("align_sources")
    # Variant parsing is a fallback that runs only when typed parsing fails.
    typed_parses = [
        call
        for call in re.findall(r"from_json\((.*?)closed", plan)
        if "Variant" not in call
    ]
    assert plan.count("EqualTo(request_kind,archive)") == len(typed_parses) == 2


def test_per_site_tables_are_not_broadcast_above_size_limit(
    spark, plan_of, cut_series_above
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Broadcast" in plan_of("latest_snapshot")
        cut_series_above(10**6)
        assert "Broadcast" not in plan_of("latest_snapshot")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_neighbour_search_has_no_cross_join(plan_of):
    assert not re.search("Cartesian|NestedLoop", plan_of("locations_near_sites"))


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first = make_scratch_path(spark, "rows")
    second = make_scratch_path(spark, "rows")
    assert first != second and first.startswith(f"{get_shared_dir(spark)}/")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(AirweftError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)

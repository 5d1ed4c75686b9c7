"""Tests that each query with a SQL equivalent returns the same rows as that SQL."""

import pytest

from airweft.queries import sql
from airweft.queries.catalog import QUERIES
from tests.support import assert_same_rows, stated

QUERIES_WITH_SQL = sorted(QUERIES.keys() & sql.names())

# One query for each plan variant triggered by a skewed site or high site cardinality.
SKEW_AWARE_QUERIES = [
    "aqi_features",
    "pm25_features",
    "split_chronological",
    "impute_median",
    "iqr_profile",
    "pm25_histogram",
    "merge_live_rows",
    "live_current_status",
    "forecast_aligned",
    "export_history_csv",
]


@pytest.mark.slow
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_small_dataset(spark, small_dir, name):
    assert_same_rows(QUERIES[name](spark, small_dir), stated(name, small_dir))

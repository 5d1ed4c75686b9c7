"""Test skew handling, broadcast limits and cleanup in the shared DataFrame helpers."""

import re
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from airweft.llm import tables
from tests.support import create_df, records


def test_hot_key_is_spread_evenly_across_partitions(spark, shuffled_joins):
    df = spark.range(8000).selectExpr("id", "if(id % 2 = 0, -1, id) AS key")
    result_df = tables.with_group_aggregates(
        df, ["key"], "id", F.min("id").alias("first")
    )
    result_df = result_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    assert (
        len(result_df) == 8000 and (result_df["first"] == result_df.key.clip(0)).all()
    )
    assert result_df.task.value_counts().max() < 1500


def test_lookup_is_broadcast_only_within_size_limit(
    spark, shuffled_joins, monkeypatch, capsys
):
    lookup_df = create_df(
        spark, [{"key": "a", "n": 1}, {"key": None, "n": 2}], "key STRING, n INT"
    )
    df = create_df(spark, [{"key": key} for key in ("a", None, "b")], "key STRING")
    for max_bytes, is_broadcast in ((1000, True), (100, False)):
        monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", max_bytes)
        joined_df = tables.join_lookup(df, lookup_df, "key")
        joined_df.explain()
        assert bool(re.search("Broadcast", capsys.readouterr().out)) == is_broadcast
        assert [row["n"] for row in records(joined_df, "key")] == [1, None, 2]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with tables.scratch_tables(spark) as store:
        file = Path(urlparse(store(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
    assert not file.parents[1].exists() and file.parents[2].exists()

"""Test resource usage and result aggregation in block-based training passes."""

from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
import pytest
from airweft.models.blocks import Blocks
from airweft.models.scaling import Scaler
from airweft.models.training_set import TrainingSet


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    """Build a training set that estimators process in eight blocks."""
    exprs = (
        "double(id % 7) AS co",
        "double(id % 11) AS so2",
        "double(id % 7 * (id % 11)) AS aqi",
    )
    df = spark.range(900).selectExpr(
        "id AS site_id", "TIMESTAMP_NTZ '2024-03-09' AS ts", *exprs
    )
    return TrainingSet.of(df, ["co", "so2"], "aqi", min_tasks=16)


def test_only_latest_checkpoint_is_retained_and_survives_unpersist(spark):
    df = spark.range(100, numPartitions=2)
    with Blocks(df) as blocks:
        checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
        unrelated_df = df.checkpoint()
        existing_checkpoints = set(checkpoint_dir.iterdir())
        for step in range(1, 5):
            blocks.update(lambda block: (block[0], block[1] + 1))
            assert blocks.merged(lambda block: block[1].sum()) == 4950 + 100 * step
            assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 1
            blocks._rdd.unpersist(blocking=True)
    assert (
        set(checkpoint_dir.iterdir()) <= existing_checkpoints
        and unrelated_df.count() == 100
    )


def test_multi_stage_merge_preserves_order_with_empty_partitions(spark, monkeypatch):
    monkeypatch.setattr("airweft.models.blocks.FAN_IN", 3)
    blocks = Blocks(spark.range(11, numPartitions=11).where("id NOT BETWEEN 2 AND 6"))
    assert blocks.merged(lambda block: str(block[0]), " ".join) == "0 1 7 8 9 10"


def test_scaling_many_features_stays_within_codegen_field_limit(spark, monkeypatch):
    features = [f"x{n}" for n in range(17)]
    exprs = [
        f"double(id % {n + 1}) AS {name}" for n, name in enumerate([*features, "aqi"])
    ]
    df = spark.range(90).selectExpr(
        "id AS site_id", "TIMESTAMP_NTZ '2024-03-09' AS ts", *exprs
    )
    expected = Scaler.fit(df, features).settled()
    original_fit = Scaler.fit
    feature_counts = []
    monkeypatch.setattr(
        Scaler,
        "fit",
        lambda *args: feature_counts.append(len(args[1])) or original_fit(*args),
    )
    assert TrainingSet.of(df, features, "aqi").scaler == expected
    assert 7 * max(feature_counts) <= int(spark.conf.get("spark.sql.codegen.maxFields"))

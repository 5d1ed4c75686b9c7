"""Spark settings that force large-table query plans on small test tables."""

import pytest


@pytest.fixture
def shuffled_joins(spark):
    """Disable auto-broadcast and partition coalescing, and lower the skew threshold to a few KB."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)

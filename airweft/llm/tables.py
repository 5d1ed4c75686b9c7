"""Shared DataFrame utilities for corpus operators: skew-resistant joins and scratch tables."""

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from airweft import folders
from airweft.session import make_scratch_path

NUM_SALTS = 4096
MAX_BROADCAST_BYTES = 16 << 20
BROADCAST_ROW_BYTES = 128
CHUNK_BYTES = 4 << 20
MIN_CHUNKS = 16
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

Materializer = Callable[[DataFrame], DataFrame]


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *values: Column,
    having: str = "true",
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function but robust to skewed groups.

    Aggregates are combined map-side and joined back on ``keys`` plus a salt hashed from
    ``salt_by``. They are replicated only for the salts present in a group, so small groups add no
    overhead. Rows with a null key, or whose group fails ``having``, are dropped.
    """
    salted = df.withColumn(
        "salt", pmod(xxhash64(salt_by), lit(NUM_SALTS)).cast("short")
    )
    groups = (
        salted.groupBy(*keys)
        .agg(*values, collect_set("salt").alias("salt"))
        .filter(having)
    )
    return salted.join(
        groups.withColumn("salt", explode("salt")), [*keys, "salt"]
    ).drop("salt")


def join_lookup(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join ``df`` to a narrow, materialized lookup ``table`` with one row per ``key``.

    The join is null-safe. The table is broadcast if its measured size is within the limit;
    otherwise this is a shuffle join, and AQE handles skewed keys.
    """
    key_bytes = coalesce(octet_length(col(key).cast("string")), lit(0))
    table_bytes = table.agg(F.sum(key_bytes + BROADCAST_ROW_BYTES)).first()[0] or 0
    table = table.withColumnRenamed(key, "looked_up")
    if table_bytes <= MAX_BROADCAST_BYTES:
        table = broadcast(table)
    return df.join(table, col(key).eqNullSafe(col("looked_up")), "left").drop(
        "looked_up"
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one ``doc_id, text`` row per non-null id, keeping ``max(text)`` among duplicates."""
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    texts = texts.filter("doc_id IS NOT NULL")
    if texts.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return texts
    return texts.groupBy("doc_id").agg(F.max("text").alias("text"))


def estimate_num_chunks(texts: DataFrame) -> int:
    """Estimate how many chunks are needed for each one to fit comfortably in task memory."""
    total_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 32)).first()[0] or 0
    )
    return max(MIN_CHUNKS, -(-total_bytes // CHUNK_BYTES))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session sets a limit.

    Spark's default suits narrow rows. With full documents, the JVM and the Python worker each hold
    several off-heap copies of a batch.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to shared scratch storage and reads it back.

    The tables survive executor loss and are deleted when the context exits. A table's upstream
    shuffle files are cleaned up as soon as it is written.
    """
    scratch_dir = make_scratch_path(spark, "tables")
    table_ids = itertools.count()

    def checkpoint(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            df.write.parquet(path)
        finally:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
        return spark.read.schema(df.schema).parquet(path)

    hadoop_fs, hadoop_path = folders.resolve_hadoop_path(spark, scratch_dir)
    hadoop_fs.mkdirs(hadoop_path)
    try:
        yield checkpoint
    finally:
        hadoop_fs.delete(hadoop_path, True)

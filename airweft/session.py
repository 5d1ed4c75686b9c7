"""SparkSession setup, shared scratch storage and lineage truncation."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from airweft import folders
from airweft.errors import AirweftError

T = TypeVar("T")

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

# None of these settings affect results, so the library also works with an externally built session.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # API responses and hourly rows compress very well, so small shuffle partitions are still costly.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Avoid recompiling generated code for every stream or after eviction from the 100-entry cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "airweft",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's default config, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder when the setting is absent.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise AirweftError(
                f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="airweft-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/airweft-{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path for intermediate data that is deleted on application exit."""
    temp_dir = make_scratch_path(spark, prefix)
    file_system, hadoop_path = folders.resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return f"{temp_dir}/data"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so that later scans benefit from column pruning."""
    path = make_temp_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def cleanup_shuffle_files(rdd: RDD) -> None:
    """Delete the shuffle files of an RDD that is no longer needed.

    Spark otherwise waits for garbage collection, which may not run until after the disks are full.
    """
    # Resolve the lineage first: Spark only cleans up dependencies that it has already resolved.
    rdd.getNumPartitions()
    rdd.cleanShuffleDependencies(blocking=True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(1, len(targets))) as pool:
        futures = [pool.submit(target) for target in targets]
        return [future.result() for future in futures]

"""Read a directory of incoming Parquet files as a streaming source."""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airweft import folders
from airweft.operators.frames import with_expressions
from airweft.sources.landing import TABLE_SCHEMAS

# A foreachBatch callback that takes the micro-batch DataFrame and its batch ID.
BatchMergeFn = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class FileStream:
    """The source directory, checkpoint location and trigger settings of a file stream.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it processes
    all available files and exits; a restart from the same checkpoint processes only new files.
    """

    source_dir: str
    checkpoint_dir: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Return a streaming DataFrame with the schema of the given landing table."""
        reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.source_dir)

    def identity(self, spark: SparkSession) -> str:
        """Return the checkpoint's query ID, which is stable across restarts; empty if never started."""
        metadata = folders.read_text_file(spark, f"{self.checkpoint_dir}/metadata")
        return json.loads(metadata)["id"] if metadata else ""

    def start(
        self, stream_df: DataFrame, merge_fn: BatchMergeFn, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its ID to ``merge_fn`` at least once."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option("checkpointLocation", self.checkpoint_dir)
        return writer.outputMode(mode).foreachBatch(merge_fn).trigger(**trigger).start()


def replay_as_stream(
    df: DataFrame, replay_dir: str, num_batches: int = 3
) -> FileStream:
    """Write ``df`` to a new directory and return a stream that replays it in several micro-batches.

    Use this to rebuild a stream's tables from an archive. Batches are unordered, which all jobs allow.
    """
    source_dir = f"{replay_dir}/source"
    bucketed_df = with_expressions(
        df, _batch=f"pmod(xxhash64({df.columns[0]}), {num_batches})"
    )
    bucketed_df.write.partitionBy("_batch").parquet(source_dir)
    source_df = df.sparkSession.read.schema(df.schema).parquet(source_dir)
    files_per_batch = max(1, math.ceil(len(source_df.inputFiles()) / num_batches))
    return FileStream(source_dir, f"{replay_dir}/checkpoint", files_per_batch)

"""Training data as blocks of NumPy arrays, for iterative learners that make thousands of passes.

Each iteration runs a cheap aggregation over all rows and depends on the previous result. Query
planning would take longer than the aggregation itself, so this module keeps the blocks in a
cached RDD, as MLlib's own iterative learners do.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from operator import itemgetter
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from airweft import folders
from airweft.models.shipping import reduce_task_overhead, to_matrix
from airweft.session import cleanup_shuffle_files, get_shared_dir

# Maximum number of partial results that one process merges, regardless of the task count.
FAN_IN = 32
# Up to this many task results are merged directly on the driver, which saves a stage per pass.
MAX_DIRECT_RESULTS = 8
# Above ENOUGH_TASKS blocks, each task handles several, up to MAX_BLOCKS_PER_TASK. ENOUGH_TASKS is
# divisible by most core counts.
ENOUGH_TASKS, MAX_BLOCKS_PER_TASK = 24, 16
# Blocks are already pickled, so caching them as is avoids decompression on every pass.
_MEMORY_DESERIALIZED = StorageLevel(
    useDisk=False, useMemory=True, useOffHeap=False, deserialized=True
)

T = TypeVar("T")
PrepareFn = Callable[[np.ndarray], Any]


def choose_num_tasks(n_blocks: int) -> int:
    """Choose a task count for blocks of binned rows, given that each task emits one result."""
    return min(
        n_blocks,
        ENOUGH_TASKS * math.ceil(n_blocks / ENOUGH_TASKS / MAX_BLOCKS_PER_TASK),
    )


class Blocks:
    """An RDD of blocks, initially ``(partition_id, matrix)`` pairs, transformed by ``update``.

    Moving data from a DataFrame to an RDD is slow. A learner that does not need the full matrix
    can pass a ``prepare`` function, which runs before the transfer and whose result replaces the
    matrix.

    The input must be numeric and deterministic: a retried task must see the same rows in the same
    order. When used as a context manager, the cache and the last checkpoint are released on exit.
    If ``block_rows`` is set, each partition is split into blocks of at most that many rows, and a
    task holds one at a time.
    """

    def __init__(
        self,
        df: DataFrame,
        prepare: PrepareFn = np.asarray,
        block_rows: int | None = None,
    ):
        def serialize_block(matrix: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch({"matrix": [pickle.dumps(prepare(matrix))]})

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer = []
            for batch in batches:
                buffer.append(to_matrix(batch.columns))
                while block_rows and sum(map(len, buffer)) > block_rows:
                    full_block, *buffer = np.split(np.vstack(buffer), [block_rows])
                    yield serialize_block(full_block)
            if buffer:
                yield serialize_block(np.vstack(buffer))

        self._spark = df.sparkSession
        get_shared_dir(self._spark)
        self._rdd = df.mapInArrow(
            build_blocks, "matrix BINARY"
        ).rdd.mapPartitionsWithIndex(
            lambda partition_id, rows: (
                (partition_id, pickle.loads(row.matrix)) for row in rows
            )
        )
        self._n_tasks = self._rdd.getNumPartitions()
        self._outdated = []

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *_) -> None:
        self._outdated.append(self._rdd)
        self._release()

    def update(self, map_fn: Callable[[Any], Any], coalesce: bool = False) -> None:
        """Lazily apply ``map_fn`` to each block. The next pass computes and checkpoints the result.

        The previous update's checkpoint is deleted once the new one is complete. Set ``coalesce``
        when the blocks become small, so that later passes process several per task.
        """

        def map_partition(blocks: Iterator) -> Iterator:
            reduce_task_overhead()
            return map(map_fn, blocks)

        self._outdated.append(self._rdd)
        self._rdd = self._rdd.mapPartitions(map_partition)
        if coalesce and (n_tasks := choose_num_tasks(self._n_tasks)) < self._n_tasks:
            self._rdd, self._n_tasks = (
                _coalesce_round_robin(self._rdd, n_tasks),
                n_tasks,
            )
        self._rdd.persist(_MEMORY_DESERIALIZED).checkpoint()

    def merged(
        self,
        map_fn: Callable[[Any], T],
        merge_fn: Callable[[list[T]], T] = sum,
        max_direct_results: int = MAX_DIRECT_RESULTS,
    ) -> T:
        """Apply ``map_fn`` to every block and merge the results in a deterministic order.

        With more than ``max_direct_results`` tasks, the executors run a tree aggregation and the
        driver receives a single result.
        """

        def aggregate_partition(partition_id: int, blocks: Iterator) -> list[tuple]:
            reduce_task_overhead()
            return (
                [(partition_id, merge_fn(results))]
                if (results := list(map(map_fn, blocks)))
                else []
            )

        def merge_in_order(indexed_results: list[tuple]) -> Any:
            return merge_fn(
                [value for _, value in sorted(indexed_results, key=itemgetter(0))]
            )

        def merge_partition(
            partition_id: int, indexed_results: Iterator[tuple]
        ) -> list[tuple]:
            reduce_task_overhead()
            return (
                [(partition_id, merge_in_order(results))]
                if (results := list(indexed_results))
                else []
            )

        partials_rdd = self._rdd.mapPartitionsWithIndex(aggregate_partition)
        n_partitions = self._n_tasks
        fan_in = FAN_IN
        while n_partitions > 1 and self._n_tasks > min(max_direct_results, fan_in):
            n_partitions = math.ceil(n_partitions / fan_in)
            partials_rdd = partials_rdd.partitionBy(
                n_partitions, lambda partition_id: partition_id // fan_in
            )
            partials_rdd = partials_rdd.mapPartitionsWithIndex(merge_partition)
        results = partials_rdd.collect()
        if n_partitions < self._n_tasks:
            cleanup_shuffle_files(partials_rdd)
        self._release()
        return merge_in_order(results)

    def _release(self) -> None:
        while self._outdated:
            if checkpoint_file := self._outdated.pop().unpersist().getCheckpointFile():
                file_system, hadoop_path = folders.resolve_hadoop_path(
                    self._spark, checkpoint_file
                )
                file_system.delete(hadoop_path, True)


def _coalesce_round_robin(rdd: RDD, n_tasks: int) -> RDD:
    """Reduce to ``n_tasks`` partitions. Unlike ``coalesce``, this is independent of data locality."""
    indexed_rdd = rdd.mapPartitionsWithIndex(
        lambda partition_id, blocks: [(partition_id, list(blocks))]
    )
    return indexed_rdd.partitionBy(n_tasks, int).mapPartitions(
        lambda pairs: (
            block for _, blocks in sorted(pairs, key=itemgetter(0)) for block in blocks
        )
    )

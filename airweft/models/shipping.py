"""Serialization, worker tuning and Arrow conversion helpers for NumPy code in Spark tasks."""

import gc
import pickle
import socket
import sys
import traceback
from collections.abc import Iterable
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

# Well below a worker's object count after imports, and well above what one task leaves behind.
_GC_FREEZE_THRESHOLD = 10_000
# Just below the upper limit of glibc's dynamic mmap threshold.
_MALLOC_WARMUP_BYTES = 30 << 20


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, including the code of classes registered by value.

    A plain broadcast pickles classes by reference, which fails on executors without the package.
    """

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def reduce_task_overhead() -> None:
    """Avoid two fixed costs that outweigh one learner iteration. Call at the start of a task.

    A reused worker runs garbage collection after every task, so its imported modules are frozen
    once to exclude them. Also, unless Spark uses Unix sockets, a task's input is not sent until TCP
    has acknowledged its code, and Linux delays that ACK by 40 ms unless ``TCP_QUICKACK`` is set.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()
    with suppress(AttributeError, OSError):
        _find_worker_socket().setsockopt(socket.IPPROTO_TCP, socket.TCP_QUICKACK, 1)


def raise_malloc_trim_threshold() -> None:
    """Make the worker retain some freed memory, so later array allocations avoid page faults.

    glibc retains up to twice the size of the largest allocation freed so far.
    """
    np.empty(_MALLOC_WARMUP_BYTES, np.uint8)


def to_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack numeric Arrow columns into a (rows, columns) float64 matrix. Nulls become NaN."""
    return np.stack(
        [column.to_numpy(zero_copy_only=False) for column in columns], 1, dtype=float
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix. Nulls become NaN."""
    return (
        pc.list_flatten(list_array)
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), -1)
    )


def _find_worker_socket() -> socket.socket | None:
    candidates = (frame.f_locals.get("sock") for frame, _ in traceback.walk_stack(None))
    return next(
        (candidate for candidate in candidates if isinstance(candidate, socket.socket)),
        None,
    )


register_pickle_by_value(__name__)

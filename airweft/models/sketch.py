"""A mergeable quantile sketch, used to compute feature bins for tree learners."""

from collections.abc import Iterable

import numpy as np

from airweft.models.shipping import register_pickle_by_value

# A sketch is exact up to this many distinct values. Above that, each merge adds a rank error of
# at most 1 / CAPACITY of the total row count.
CAPACITY = 4096

# Ascending values, and for each the number of rows in the interval (previous value, value].
Sketch = tuple[np.ndarray, np.ndarray]


def sketch_of(column: np.ndarray) -> Sketch:
    """Build a sketch from one task's values."""
    return _compress_sketch(*np.unique(column, return_counts=True))


def merge(sketches: Iterable[Sketch]) -> Sketch:
    """Merge several sketches into one that covers all their rows."""
    values, counts = map(np.concatenate, zip(*sketches))
    unique_values, inverse = np.unique(values, return_inverse=True)
    return _compress_sketch(unique_values, np.bincount(inverse, counts))


def bin_edges(sketch: Sketch, n_bins: int) -> np.ndarray:
    """Return the ascending upper edges of approximately equal-frequency bins.

    Edges lie midway between adjacent values. The last bin and any unused bins end at infinity.
    """
    values, counts = sketch
    split_indices = np.arange(len(values) - 1)
    if len(values) > n_bins:
        split_indices = np.unique(
            np.minimum(_quantile_indices(counts, n_bins), split_indices[-1])
        )
    return np.append(
        (values[split_indices] + values[split_indices + 1]) / 2,
        [np.inf] * (n_bins - len(split_indices)),
    )


def _compress_sketch(values: np.ndarray, counts: np.ndarray) -> Sketch:
    if len(values) <= CAPACITY:
        return values, counts
    retained_indices = np.union1d(
        _quantile_indices(counts, CAPACITY), [len(values) - 1]
    )
    return values[retained_indices], np.diff(
        np.cumsum(counts)[retained_indices], prepend=0
    )


def _quantile_indices(counts: np.ndarray, n_quantiles: int) -> np.ndarray:
    return np.searchsorted(
        np.cumsum(counts), np.arange(1, n_quantiles) * counts.sum() / n_quantiles
    )


register_pickle_by_value(__name__)

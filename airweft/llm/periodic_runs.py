"""Detect and collapse repetition loops in generated and scraped text.

A *run* is a maximal span in which words one *period* apart are identical and which has no smaller
period. Detection is exact for periods of any length.

Rows are processed independently, including those with a null or duplicate ``doc_id``, so there is
no shuffle. Null, empty and blank texts have no words and are left unchanged. A text of n words
takes about O(n log n) time, however repetitive it is. Empty input produces an empty result.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct

from airweft.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    span_coverage_mask,
    concat_ranges,
    segment_sums,
    split_batches_by_bytes,
)
from airweft.llm.square_catchers import END, PERIOD, PRIME, START, PeriodicRunDetector
from airweft.llm.tables import configure_arrow_batch_size
from airweft.llm.words import Words

WORDS_PER_STEP = 1 << 18
ADDED_COLUMNS = ("n_words", "n_dropped", "runs")
_RUN_RESULT_SCHEMA = """n_words long, n_dropped long,
               runs array<struct<start long, length long, period long>>, collapsed binary"""


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a reported run: at least ``min_words`` words and ``min_periods`` periods."""

    min_words: int = 6
    min_periods: int = 4

    def __post_init__(self):
        if self.min_periods < 2:
            raise ValueError("A run spans at least two periods.")


def collapse_runs(
    docs_df: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Collapse every run in ``text`` to its first period.

    Each dropped word is removed with its preceding whitespace; the rest of the text is unchanged.
    Adds ``n_words``, ``n_dropped`` and ``runs``, replacing existing columns with those names and
    passing all others through. ``runs`` lists each run's ``start``, ``length`` and ``period`` in
    words, sorted by start and then period.
    """
    configure_arrow_batch_size(docs_df.sparkSession)

    @arrow_udf(_RUN_RESULT_SCHEMA)
    def detect_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = split_batches_by_bytes([pa.record_batch({"text": texts})])
            yield pa.concat_arrays(
                [
                    _compute_run_results(Words.of(chunk["text"]), thresholds)
                    for chunk in chunks
                ]
            )

    result_df = docs_df.drop(*ADDED_COLUMNS).select(
        struct("*").alias("row"), detect_runs(col("text").cast("binary")).alias("found")
    )
    collapsed_text = expr("if(found.n_dropped > 0, string(found.collapsed), row.text)")
    result_df = result_df.withColumn(
        "row", col("row").withField("text", collapsed_text)
    )
    return result_df.select("row.*", *(f"found.{name}" for name in ADDED_COLUMNS))


def most_repeated_run(runs: str = "runs") -> Column:
    """Return the run spanning the most periods (the first on ties), or null if there are none."""
    has_more_periods = "run.length * best.period > best.length * run.period"
    return expr(
        f"aggregate({runs}, get({runs}, 0), (best, run) -> if({has_more_periods}, run, best))"
    )


def find_runs(words: Words, thresholds: RunThresholds) -> np.ndarray:
    """Return the start, end and period of each run in a batch, using batch-wide word indices."""
    encoded = words.strings().dictionary_encode()
    # Terminate each text with a unique sentinel so that runs cannot cross text boundaries.
    sentinels = len(encoded.dictionary) + np.arange(len(words.counts))
    sequence = np.insert(encoded.indices.to_numpy(), words.bounds[1:], sentinels)
    runs = _find_verified_runs(
        sequence, int(words.counts.max()) // thresholds.min_periods
    )
    lengths = runs[END] - runs[START]
    runs = runs[
        :,
        lengths
        >= np.maximum(thresholds.min_words, thresholds.min_periods * runs[PERIOD]),
    ]
    runs[[START, END]] -= np.searchsorted(
        words.bounds[1:] + np.arange(len(sentinels)), runs[START]
    )
    return runs[:, np.lexsort(runs[[PERIOD, START]])]


def _find_verified_runs(sequence: np.ndarray, max_period: int) -> np.ndarray:
    """Find all runs of at least two periods, retrying with a new hash base after a collision."""
    chunks = np.split(sequence, range(WORDS_PER_STEP, len(sequence), WORDS_PER_STEP))
    for base in _bases():
        detector = PeriodicRunDetector(len(sequence), max_period, base)
        runs = np.hstack([detector.append(chunk) for chunk in chunks])
        run_batches = np.array_split(
            runs, 1 + (runs[END] - runs[START]).sum() // len(sequence), axis=1
        )
        if all(_are_periodic(sequence, *run_batch) for run_batch in run_batches):
            return runs


def _bases() -> Iterator[int]:
    """Generate random hash bases to prevent crafted collisions. Results do not depend on the base."""
    rng = np.random.default_rng()
    return (int(rng.integers(2, PRIME)) for _ in itertools.count())


def _are_periodic(sequence: np.ndarray, starts, ends, periods) -> bool:
    overlaps = ends - starts - periods
    return np.array_equal(
        *(
            sequence[concat_ranges(offsets, overlaps)]
            for offsets in (starts, starts + periods)
        )
    )


def _compute_run_results(words: Words, thresholds: RunThresholds) -> pa.StructArray:
    """Compute one ``_RUN_RESULT_SCHEMA`` struct per text; ``collapsed`` is empty if it has no runs."""
    starts, ends, periods = find_runs(words, thresholds)
    run_offsets = np.searchsorted(starts, words.bounds)
    relative_starts = starts - np.repeat(words.bounds[:-1], np.diff(run_offsets))
    runs = pa.record_batch(
        {"start": relative_starts, "length": ends - starts, "period": periods}
    )

    sizes = np.where(np.diff(run_offsets) > 0, np.diff(words.text_bounds) - 1, 0)
    byte_indices = concat_ranges(words.text_bounds[:-1], sizes)
    drop_starts, drop_ends = np.searchsorted(
        byte_indices, words.ends[[starts + periods - 1, ends - 1]]
    )
    keep_mask = ~span_coverage_mask(drop_starts, drop_ends, len(byte_indices))
    collapsed_offsets = sizes_to_offsets(
        segment_sums(keep_mask, sizes_to_offsets(sizes))
    )
    columns = {
        "n_words": words.counts,
        "n_dropped": segment_sums(
            span_coverage_mask(starts + periods, ends, len(words.ends)), words.bounds
        ),
        "runs": to_list_array(runs.to_struct_array(), run_offsets),
        "collapsed": to_binary_array(
            words.data[byte_indices[keep_mask]], collapsed_offsets
        ),
    }
    return pa.record_batch(columns).to_struct_array()

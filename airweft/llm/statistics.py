"""Per-document text statistics and the derived ratio metrics used by the quality models."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from airweft.llm.arrays import (
    span_coverage_mask,
    run_start_mask,
    sizes_to_parent_indices,
    segment_sums,
    split_batches_by_bytes,
)
from airweft.llm.words import GOLDEN_GAMMA, Words, hash_ngrams, hash_spans

WHITESPACE_BYTES = b" \t\n\v\f\r"
REPEAT_WINDOW = 3

# The UTF-8 bytes counted for each column. Bytes 0x80 to 0xBF are continuation bytes.
BYTE_CLASSES = {
    "word_chars": bytes(
        set(range(256)) - set(range(0x80, 0xC0)) - set(WHITESPACE_BYTES)
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "n_digits": b"0123456789",
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
}
BYTE_CLASS_MATRIX = np.array(
    [np.isin(range(256), list(byte_class)) for byte_class in BYTE_CLASSES.values()]
).T
WORD_COUNT_COLUMNS = "n_words", "n_distinct_words", "n_doubled_words", "n_repeat_words"
COUNT_COLUMNS = (*WORD_COUNT_COLUMNS, *BYTE_CLASSES, "n_lines", "n_dup_lines")

# The (numerator, denominator) columns of each metric. A metric is 0 when its denominator is 0.
RATIO_METRICS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stop_share": ("n_stops", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def compute_text_statistics(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols`` and all ``COUNT_COLUMNS`` for each row's full text.

    ``word_chars`` counts the code points in words, ``n_doubled_words`` the words equal to the
    previous word, ``n_repeat_words`` the words in any trigram that occurs more than once in the
    text, ``n_lines`` the non-blank lines and ``n_dup_lines`` those that duplicate an earlier line.
    All counts are 0 for null or empty text. Words and lines are compared by 64-bit hashes.
    """
    input_df = docs.select("doc_id", *passthrough_cols, col("text").cast("string"))
    schema_df = input_df.drop("text").withColumns(
        {name: lit(None).cast("long") for name in COUNT_COLUMNS}
    )
    return input_df.mapInArrow(
        lambda batches: map(_compute_batch_counts, split_batches_by_bytes(batches)),
        schema_df.schema,
    )


def ratio_metric(name: str) -> Column:
    """Build the expression for one of the ``RATIO_METRICS`` over ``compute_text_statistics`` output."""
    return expr("{} / greatest({}, 1)".format(*RATIO_METRICS[name]))


def _compute_batch_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    counts = {**_word_counts(words), **_byte_counts(words), **_line_counts(words)}
    result = batch.drop_columns("text")
    for name in COUNT_COLUMNS:
        result = result.append_column(name, pa.array(counts[name], pa.int64()))
    return result


def _byte_counts(words: Words) -> dict[str, np.ndarray]:
    spans = pairwise(words.text_bounds.tolist())
    histograms = np.array(
        [np.bincount(words.data[start:end], minlength=256) for start, end in spans]
    )
    return dict(zip(BYTE_CLASSES, (histograms @ BYTE_CLASS_MATRIX).T))


def _word_counts(words: Words) -> dict[str, np.ndarray]:
    hashes = words.hashes()
    row_indices = sizes_to_parent_indices(words.counts)
    starts, _ = words.windows(REPEAT_WINDOW)
    ngram_hashes = (
        hash_ngrams(hashes, starts, REPEAT_WINDOW)
        + row_indices[starts].astype(np.uint64) * GOLDEN_GAMMA
    )
    order = np.argsort(ngram_hashes)
    is_run_start = run_start_mask(ngram_hashes[order])
    repeat_starts = starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
    repeat_mask = span_coverage_mask(
        repeat_starts, repeat_starts + REPEAT_WINDOW, len(hashes)
    )
    return {
        "n_words": words.counts,
        "n_distinct_words": _count_distinct_per_segment(hashes, words.bounds),
        "n_doubled_words": segment_sums(
            ~run_start_mask(hashes, row_indices), words.bounds
        ),
        "n_repeat_words": segment_sums(repeat_mask, words.bounds),
    }


def _line_counts(words: Words) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    offsets = np.searchsorted(starts, words.text_bounds)
    n_distinct = _count_distinct_per_segment(
        hash_spans(words.data, starts, ends), offsets
    )
    return {"n_lines": np.diff(offsets), "n_dup_lines": np.diff(offsets) - n_distinct}


def _count_distinct_per_segment(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    hashes = hashes.copy()
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    return segment_sums(
        run_start_mask(hashes, sizes_to_parent_indices(np.diff(offsets))), offsets
    )

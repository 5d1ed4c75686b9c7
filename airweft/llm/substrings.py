"""Deduplicate passages across documents using sharded Aho-Corasick automata."""

from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from airweft.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    span_coverage_mask,
    run_start_mask,
    sizes_to_parent_indices,
    concat_ranges,
    segment_sums,
    split_batches_by_bytes,
)
from airweft.llm.passages import find_repeated_passages
from airweft.llm.tables import deduplicate_by_doc_id, scratch_tables
from airweft.llm.words import Words
from airweft.session import materialize

RESULT_SCHEMA = """
    doc_id long, text string, n_words long, n_removed long,
    removed array<struct<start: long, length: long>>"""
SHARD_BYTES = 1 << 20
SYMBOLS_PER_WORD = 3


def remove_repeated_passages(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs under a smaller ``doc_id``.

    Repeated passages are found by fingerprint and extracted from the earlier document. Each shard
    of documents then builds an automaton from only its own candidate passages and scans its
    documents with it, so automata stay small and every document is scanned once. Only exact
    word-for-word matches are removed, and windows are evaluated against the original input.

    Returns ``doc_id``, the remaining ``text`` with whitespace preserved, ``n_words``, ``n_removed``
    and the ``removed`` spans in word offsets. Null text stays null and has no words, text shorter
    than a window is unchanged, long texts are not truncated, and repeats within a single document
    are kept. Rows are deduplicated by ``doc_id``, keeping the maximum text, and rows with a null
    ``doc_id`` are dropped. Other columns are ignored, and empty input yields an empty result.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    texts_df = deduplicate_by_doc_id(docs)
    with scratch_tables(docs.sparkSession) as store:
        passages_df = find_repeated_passages(texts_df, window_words, store).groupBy(
            "doc_id"
        )
        passages_df = passages_df.agg(
            collect_list(struct("origin", "passage")).alias("passages")
        )
        passages_df = materialize(passages_df)
    return texts_df.join(passages_df.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        lambda batches: map(_clean_shard, split_batches_by_bytes(batches, SHARD_BYTES)),
        RESULT_SCHEMA,
    )


class PassageAutomaton:
    """Finds every occurrence of a set of passages, ignoring whitespace differences between words."""

    def __init__(self, passages: pa.Array, origins: np.ndarray):
        words = Words.of(passages)
        self.vocabulary = words.strings().unique()
        self.lengths, self.origins = words.counts, origins
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        encoded = self._spell(words)
        # Duplicate passages overwrite each other, so add the one with the earliest origin last.
        for passage_index in np.argsort(origins)[::-1].tolist():
            self.automaton.add_word(encoded[passage_index], passage_index)
        self.automaton.make_automaton()

    def repeated_words(self, words: Words, doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by a passage that originates in an earlier document."""
        starts, ends = [], []
        for text, doc_id, word_offset in zip(self._spell(words), doc_ids, words.bounds):
            matches = np.fromiter(
                chain.from_iterable(self.automaton.iter(text)), np.int64
            )
            end_positions = matches[0::2]
            passage_indices = matches[1::2]
            is_duplicate = self.origins[passage_indices] < doc_id
            ends.append(
                word_offset + end_positions[is_duplicate] // SYMBOLS_PER_WORD + 1
            )
            starts.append(ends[-1] - self.lengths[passage_indices[is_duplicate]])
        return span_coverage_mask(
            np.concatenate(starts), np.concatenate(ends), len(words.starts)
        )

    def _spell(self, words: Words) -> list[str]:
        """Encode each word as three symbols from disjoint alphabets so matches align with word boundaries."""
        codes = (
            pc.index_in(words.strings(), self.vocabulary).fill_null(-1).to_numpy() + 1
        )
        symbols = np.stack(
            [1 + codes % 32, 33 + codes // 32 % 64, 97 + codes // 2048], axis=1
        )
        encoded = symbols.astype("<u4").tobytes().decode("utf-32-le")
        return [
            encoded[start:end]
            for start, end in pairwise((SYMBOLS_PER_WORD * words.bounds).tolist())
        ]


def _clean_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(shard["text"])
    passages = shard["passages"].flatten()
    removed_mask = np.zeros(len(words.starts), bool)
    if len(passages):
        automaton = PassageAutomaton(
            passages.field("passage"), passages.field("origin").to_numpy()
        )
        removed_mask = automaton.repeated_words(words, shard["doc_id"].to_numpy())

    row_indices = sizes_to_parent_indices(words.counts)
    run_offsets = np.append(
        np.flatnonzero(run_start_mask(removed_mask, row_indices)), len(removed_mask)
    )
    is_removed_run = removed_mask[run_offsets[:-1]]
    starts = run_offsets[:-1][is_removed_run]
    ends = run_offsets[1:][is_removed_run]
    span_offsets = np.searchsorted(starts, words.bounds)
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[row_indices[starts]], ends - starts], ["start", "length"]
    )
    cleaned_texts = _remove_spans(words, starts, ends, span_offsets)
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"],
            "text": pc.if_else(shard["text"].is_valid(), cleaned_texts, None),
            "n_words": words.counts,
            "n_removed": segment_sums(removed_mask, words.bounds),
            "removed": to_list_array(spans, span_offsets),
        }
    )


def _remove_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray, span_offsets: np.ndarray
) -> pa.StringArray:
    """Return the texts with the given word spans and each span's trailing whitespace removed."""
    text_ends = words.text_bounds[1:] - 1
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    removed_sizes = (
        np.minimum(next_word_starts, np.repeat(text_ends, np.diff(span_offsets)))
        - words.starts[starts]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = False
    keep_mask[concat_ranges(words.starts[starts], removed_sizes)] = False
    sizes = np.diff(words.text_bounds) - 1 - segment_sums(removed_sizes, span_offsets)
    return to_binary_array(words.data[keep_mask], sizes_to_offsets(sizes)).view(
        pa.string()
    )

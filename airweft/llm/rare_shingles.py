"""Select each document's rarest shingles, such that similar documents must share at least one.

This is prefix filtering (Bayardo et al., 2007) with shingles ordered by corpus-wide frequency.
Texts are partitioned into chunks of bounded size. Each chunk requests the frequency of each
distinct shingle once, so a very common shingle costs one entry per chunk and does not cause skew.
"""

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from airweft.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    group_by_bucket,
    flatten_to_numpy,
    segment_sums,
)
from airweft.llm.tables import estimate_num_chunks
from airweft.llm.words import shingle_sets

COUNT_REQUEST_SCHEMA = "chunk long, bucket long, tags array<int>, counts array<byte>"
COUNT_RESPONSE_SCHEMA = "chunk long, bucket long, levels array<byte>"
PROFILE_SCHEMA = """
    doc_id long, n_shingles long, n_private long, copy_of long,
    set_digest binary, rarest array<long>, text string"""
LEVELS_PER_DOUBLING = 4
HALF_WORD_BITS = np.uint64(32)


def build_shingle_profiles(
    texts_df: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one row per text with ``n_shingles`` and ``n_private`` (shingles unique to that text).

    A text with too many unique shingles cannot match any other, so its remaining columns are null.
    Otherwise, ``copy_of`` is the first text in its chunk with the same shingle set. Only that
    representative has ``set_digest``, the ``rarest`` shared shingles and ``text`` populated.
    """
    num_chunks = estimate_num_chunks(texts_df)

    def build_count_requests(chunk: pa.Table) -> pa.Table:
        shingles, _ = shingle_sets(chunk["text"], shingle_words)
        keys, counts = np.unique(
            _counter_keys(shingles, num_chunks), return_counts=True
        )
        bucketed = group_by_bucket(
            keys >> HALF_WORD_BITS,
            tags=keys.astype(np.int32),
            counts=_quantize_counts(counts),
        )
        return pa.table(
            {"chunk": pa.repeat(chunk["chunk"][0], len(bucketed["bucket"])), **bucketed}
        )

    def profile_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("doc_id")
        shingles, offsets = shingle_sets(chunk["text"], shingle_words)
        _, key_indices = np.unique(
            _counter_keys(shingles, num_chunks), return_inverse=True
        )
        levels = flatten_to_numpy(responses.sort_by("bucket")["levels"])[key_indices]
        return _build_chunk_profiles(chunk, shingles, offsets, levels, threshold)

    chunks = texts_df.withColumn("chunk", pmod(xxhash64("doc_id"), lit(num_chunks)))
    chunks = chunks.repartition("chunk").groupBy("chunk")
    requests_df = chunks.applyInArrow(build_count_requests, COUNT_REQUEST_SCHEMA)
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        _aggregate_bucket_counts, COUNT_RESPONSE_SCHEMA
    )
    return chunks.cogroup(responses_df.groupBy("chunk")).applyInArrow(
        profile_chunk, PROFILE_SCHEMA
    )


def _counter_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack a bucket and a 32-bit tag into each key. Collisions only overestimate frequencies."""
    return (
        (shingles >> HALF_WORD_BITS) % np.uint64(num_buckets) << HALF_WORD_BITS
    ) | shingles.astype(np.uint32)


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to a one-byte log scale on which only a count of 1 maps to 0."""
    return np.minimum(np.rint(LEVELS_PER_DOUBLING * np.log2(counts)), 127).astype(
        np.int8
    )


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    _, tag_indices = np.unique(flatten_to_numpy(bucket["tags"]), return_inverse=True)
    totals = np.bincount(
        tag_indices, np.exp2(flatten_to_numpy(bucket["counts"]) / LEVELS_PER_DOUBLING)
    )
    offsets = sizes_to_offsets(pc.list_value_length(bucket["tags"]).to_numpy())
    levels = to_list_array(_quantize_counts(totals)[tag_indices], offsets)
    return pa.table(
        {"chunk": bucket["chunk"], "bucket": bucket["bucket"], "levels": levels}
    )


def _build_chunk_profiles(
    chunk: pa.Table,
    shingles: np.ndarray,
    offsets: np.ndarray,
    levels: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    sizes = np.diff(offsets)
    private_counts = segment_sums(levels == 0, offsets)
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.minimum(sizes, sizes - min_overlaps + 1)
    doc_ids = chunk["doc_id"].to_pylist()
    copy_of, digests, rarest, text_rows = ([None] * len(doc_ids) for _ in range(4))
    first_id_by_digest = {}
    for row in np.flatnonzero(private_counts < prefix_lengths):
        doc_slice = slice(offsets[row], offsets[row + 1])
        digest = hashlib.sha256(shingles[doc_slice]).digest()
        copy_of[row] = first_id_by_digest.setdefault(digest, doc_ids[row])
        if copy_of[row] == doc_ids[row]:
            prefix = np.argsort(levels[doc_slice], kind="stable")[
                private_counts[row] : prefix_lengths[row]
            ]
            digests[row], text_rows[row] = digest, row
            rarest[row] = shingles[doc_slice][prefix].view(np.int64)
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "n_shingles": sizes,
            "n_private": private_counts,
            "copy_of": pa.array(copy_of, pa.int64()),
            "set_digest": pa.array(digests, pa.binary()),
            "rarest": pa.array(rarest, pa.list_(pa.int64())),
            "text": chunk["text"].take(pa.array(text_rows, pa.int64())),
        }
    )

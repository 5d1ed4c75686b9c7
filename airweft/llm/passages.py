"""Find passages that are duplicated across documents by fingerprinting every word window."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airweft.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    group_by_bucket,
    flatten_to_numpy,
    run_start_mask,
    sizes_to_parent_indices,
    concat_ranges,
    split_batches_by_bytes,
)
from airweft.llm.tables import CHUNK_BYTES, Materializer, estimate_num_chunks
from airweft.llm.words import Words, hash_ngrams, mix

WINDOW_COLUMNS = ("fingerprint", "doc_id", "position")
REPEAT_COLUMNS = ("doc_id", "position", "origin", "origin_position")
BUCKET_SCHEMA = """
    is_repeat boolean, bucket long, fingerprint array<long>, doc_id array<long>,
    position array<int>, origin array<long>, origin_position array<int>"""
SPAN_COLUMNS = ["origin", "start", "length"]
SPAN_SCHEMA = "origin long, start int, length int"
# Longer passages are split into overlapping ones to limit the depth of the matching automata.
MAX_WINDOWS = 128


def find_repeated_passages(
    texts_df: DataFrame, window_words: int, materializer: Materializer
) -> DataFrame:
    """Return ``doc_id, origin, passage`` for passages that also occur in an earlier document.

    Every window that also occurs in a document with a smaller id is covered by one of the passages
    returned for its ``doc_id``. ``texts_df`` must have one row per non-null ``doc_id``.
    """
    spans_df = materializer(_find_repeated_spans(texts_df, window_words))
    origin_spans = (
        spans_df.select(*SPAN_COLUMNS).distinct().groupBy(col("origin").alias("doc_id"))
    )
    origin_spans = origin_spans.agg(
        collect_list(struct("start", "length")).alias("places")
    )
    passages_df = texts_df.join(origin_spans.hint("shuffle_hash"), "doc_id").mapInArrow(
        lambda batches: (
            _extract_passages(batch, window_words)
            for batch in split_batches_by_bytes(batches)
        ),
        f"{SPAN_SCHEMA}, passage binary",
    )
    return spans_df.join(passages_df, SPAN_COLUMNS).select(
        "doc_id", "origin", "passage"
    )


def _find_repeated_spans(texts_df: DataFrame, window_words: int) -> DataFrame:
    """For each document, find the spans of earlier documents whose fingerprints it repeats.

    Each batch resolves its own repeats and shuffles a fingerprint only for the first document that
    has it, so very common windows do not cause skew. Bucketing by a second hash keeps the collision
    probability near 1e-13 per window, regardless of corpus size.
    """
    num_buckets = np.uint64(estimate_num_chunks(texts_df))
    schema = to_arrow_schema(StructType.fromDDL(BUCKET_SCHEMA))

    def build_bucket_batch(bucket_keys: np.ndarray, columns: dict) -> pa.RecordBatch:
        bucketed = group_by_bucket(
            mix(bucket_keys.view(np.uint64)) % num_buckets, **columns
        )
        num_rows = len(bucketed["bucket"])
        bucketed["is_repeat"] = pa.repeat("origin" in columns, num_rows)
        arrays = [
            bucketed.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
        ]
        return pa.record_batch(arrays, schema=schema)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, CHUNK_BYTES):
            windows, bucket_hashes = _fingerprint_windows(batch, window_words)
            is_first, repeats = _find_repeated_windows(**windows)
            first_windows = {name: column[is_first] for name, column in windows.items()}
            yield build_bucket_batch(bucket_hashes[is_first], first_windows)
            yield build_bucket_batch(repeats["doc_id"], repeats)

    def find_bucket_repeats(bucket: pa.Table) -> pa.Table:
        if bucket["is_repeat"][0].as_py():
            return bucket
        _, repeats = _find_repeated_windows(
            *(flatten_to_numpy(bucket[name]) for name in WINDOW_COLUMNS)
        )
        return pa.Table.from_batches([build_bucket_batch(repeats["doc_id"], repeats)])

    buckets = texts_df.mapInArrow(fingerprint_batches, BUCKET_SCHEMA).groupBy(
        "is_repeat", "bucket"
    )
    repeats_df = buckets.applyInArrow(find_bucket_repeats, BUCKET_SCHEMA).select(
        "bucket", *REPEAT_COLUMNS
    )
    return repeats_df.groupBy("bucket").applyInArrow(
        _merge_adjacent_repeats, f"doc_id long, {SPAN_SCHEMA}"
    )


def _fingerprint_windows(
    batch: pa.RecordBatch, window_words: int
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    words = Words.of(batch["text"])
    hashes, (starts, counts) = words.hashes(), words.windows(window_words)
    prefix_sums = np.cumsum(hashes)
    windows = {
        "fingerprint": hash_ngrams(hashes, starts, window_words).view(np.int64),
        "doc_id": np.repeat(batch["doc_id"].to_numpy(), counts),
        "position": concat_ranges(0, counts).astype(np.int32),
    }
    return (
        windows,
        prefix_sums[starts + window_words - 1] - prefix_sums[starts] + hashes[starts],
    )


def _find_repeated_windows(
    fingerprint: np.ndarray, doc_id: np.ndarray, position: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return a mask of the windows not seen in an earlier document, and the origins of the rest."""
    order = np.argsort(fingerprint)
    is_group_start = run_start_mask(fingerprint[order])
    rows = order[~(is_group_start & np.roll(is_group_start, -1))]
    rows = rows[np.lexsort((position[rows], doc_id[rows], fingerprint[rows]))]
    is_group_start = run_start_mask(fingerprint[rows])
    origin_rows = rows[is_group_start][np.cumsum(is_group_start) - 1]
    is_repeat = doc_id[rows] > doc_id[origin_rows]
    rows = rows[is_repeat]
    origin_rows = origin_rows[is_repeat]
    is_first = np.ones(len(order), bool)
    is_first[rows] = False
    columns = doc_id[rows], position[rows], doc_id[origin_rows], position[origin_rows]
    return is_first, dict(zip(REPEAT_COLUMNS, columns))


def _merge_adjacent_repeats(bucket: pa.Table) -> pa.Table:
    """Merge repeats that are consecutive in both documents into spans of ``length`` windows."""
    doc_id, position, origin, start = (
        flatten_to_numpy(bucket[name]) for name in REPEAT_COLUMNS
    )
    order = np.lexsort((position, doc_id))
    doc_id = doc_id[order]
    position = position[order]
    origin = origin[order]
    start = start[order]
    indices = np.arange(len(order))
    is_start = run_start_mask(
        doc_id, origin, position - indices, start - indices, start // MAX_WINDOWS
    )
    lengths = np.diff(np.flatnonzero(is_start), append=len(is_start)).astype(np.int32)
    spans = pa.table(
        [doc_id[is_start], origin[is_start], start[is_start], lengths],
        ["doc_id", *SPAN_COLUMNS],
    )
    return spans.group_by(spans.column_names, use_threads=False).aggregate([])


def _extract_passages(batch: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    spans = batch["places"].flatten()
    rows = sizes_to_parent_indices(pc.list_value_length(batch["places"]).to_numpy())
    first_words = words.bounds[rows] + spans.field("start").to_numpy()
    last_words = first_words + spans.field("length").to_numpy() + window_words - 2
    sizes = words.ends[last_words] - words.starts[first_words]
    passages = to_binary_array(
        words.data[concat_ranges(words.starts[first_words], sizes)],
        sizes_to_offsets(sizes),
    )
    columns = [batch["doc_id"].take(rows), *spans.flatten(), passages]
    return pa.record_batch(columns, [*SPAN_COLUMNS, "passage"])

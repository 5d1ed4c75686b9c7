"""Per-document token counts, computed without fully tokenizing any document.

The subword pieces of each distinct pre-token in the corpus are counted once. This vocabulary is
joined to per-document pre-token frequencies, and the products are summed. No token ids are stored.

The vocabulary grows with the corpus and is heavily skewed. Its most frequent entries, up to a size
limit, are therefore broadcast and joined map-side. Only the remaining entries are shuffled, and
none of those is frequent enough to skew a partition.

Null text is treated as empty, invalid UTF-8 becomes replacement characters, and long texts are not
truncated. Rows with a null ``doc_id`` are dropped, and duplicate ids resolve to ``max(text)``.
Other columns are ignored. Empty input returns an empty result.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from airweft.llm.arrays import (
    to_list_array,
    sizes_to_parent_indices,
    segment_sums,
    split_batches_by_bytes,
)
from airweft.llm.pre_tokens import load_splitter
from airweft.llm.tables import (
    MAX_BROADCAST_BYTES,
    deduplicate_by_doc_id,
    configure_arrow_batch_size,
    scratch_tables,
)
from airweft.models.shipping import broadcast
from airweft.operators.frames import with_expressions, project, aggregate_by, union_all
from airweft.session import materialize

SLICE_BYTES = 4 << 20
# A vocabulary entry's size in Arrow, and its broadcast priority (log-bucketed occurrences per byte).
_ENTRY_BYTES = "(length(pre_token) + 8)"
_PRIORITY_EXPR = f"floor(4 * log2(occurrences / {_ENTRY_BYTES}))"
_FREQUENCIES_SCHEMA = """doc_id long, n_bytes long, n_tokens long,
                  rare array<struct<pre_token binary, frequency long>>"""


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return each document's ``doc_id``, UTF-8 size ``n_bytes`` and token count ``n_tokens``.

    ``tokenizer_file`` is a ``tokenizers`` file or a SentencePiece ``.model``; executors do not need
    access to it. No BOS or EOS token is added, and special-token strings in the text are counted
    as the corresponding library counts them.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    splitter = broadcast(spark, load_splitter(tokenizer_file))
    texts = with_expressions(
        deduplicate_by_doc_id(docs), text="make_valid_utf8(coalesce(text, ''))"
    )
    with scratch_tables(spark) as checkpoint:
        vocabulary = checkpoint(_build_vocabulary(texts, splitter))
        is_frequent = expr(_PRIORITY_EXPR) >= _min_broadcast_priority(
            vocabulary, max_broadcast_bytes
        )
        frequent_vocab = broadcast(
            spark, vocabulary.filter(is_frequent).drop("occurrences").toArrow()
        )
        partial_counts = checkpoint(
            _join_frequent_pre_tokens(texts, splitter, frequent_vocab)
        )
        frequent_vocab.unpersist()
        rare = partial_counts.selectExpr("doc_id", "inline(rare)")
        rare = rare.join(vocabulary.filter(~is_frequent).hint("merge"), "pre_token")
        count_dfs = [
            partial_counts.drop("rare"),
            project(rare, "doc_id", n_tokens="frequency * n_pieces"),
        ]
        sum_exprs = {name: f"sum({name})" for name in ("n_bytes", "n_tokens")}
        return materialize(aggregate_by(union_all(count_dfs), ["doc_id"], **sum_exprs))


def _build_vocabulary(texts: DataFrame, splitter: Broadcast) -> DataFrame:
    """Return each distinct ``pre_token`` with its ``occurrences`` and ``n_pieces``."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, SLICE_BYTES):
            counts = splitter.value.split(batch["text"]).values.value_counts()
            yield pa.record_batch(counts.flatten(), ["pre_token", "occurrences"])

    @arrow_udf("int")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(splitter.value.count_pieces(pre_tokens.to_pylist()), pa.int32())

    batch_counts = texts.select("text").mapInArrow(
        count_occurrences, "pre_token binary, occurrences long"
    )
    vocabulary = aggregate_by(
        batch_counts, ["pre_token"], occurrences="sum(occurrences)"
    )
    return vocabulary.withColumn("n_pieces", count_pieces("pre_token"))


def _min_broadcast_priority(vocabulary: DataFrame, max_bytes: int) -> float:
    """Return the lowest priority such that all entries at or above it fit in ``max_bytes``."""
    bucket_sizes = aggregate_by(
        with_expressions(vocabulary, worth=_PRIORITY_EXPR),
        ["worth"],
        size=f"sum({_ENTRY_BYTES})",
    )
    buckets = sorted(bucket_sizes.collect(), reverse=True)
    cumulative_sizes = accumulate(bucket.size for bucket in buckets)
    eligible_priorities = [
        bucket.worth
        for bucket, total in zip(buckets, cumulative_sizes)
        if total <= max_bytes
    ]
    return min(eligible_priorities, default=np.inf)


def _join_frequent_pre_tokens(
    texts: DataFrame, splitter: Broadcast, frequent_vocab: Broadcast
) -> DataFrame:
    """Sum ``n_tokens`` over each document's frequent pre-tokens and collect the rest in ``rare``."""

    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, SLICE_BYTES):
            batch_vocab, row_indices, vocab_indices, frequencies = _count_pre_tokens(
                splitter.value.split(batch["text"])
            )
            # Build the hash table from the batch's pre-tokens, the smaller side of the join.
            match_indices = pc.index_in(frequent_vocab.value["pre_token"], batch_vocab)
            n_pieces = np.full(len(batch_vocab), -1)
            n_pieces[match_indices.drop_null()] = frequent_vocab.value[
                "n_pieces"
            ].filter(match_indices.is_valid())
            token_counts = frequencies * n_pieces[vocab_indices]
            row_numbers = np.arange(len(batch) + 1)
            is_rare = token_counts < 0
            rare = {
                "pre_token": batch_vocab.take(vocab_indices[is_rare]),
                "frequency": frequencies[is_rare],
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": segment_sums(
                        token_counts * ~is_rare,
                        np.searchsorted(row_indices, row_numbers),
                    ),
                    "rare": to_list_array(
                        pa.record_batch(rare).to_struct_array(),
                        np.searchsorted(row_indices[is_rare], row_numbers),
                    ),
                }
            )

    return texts.mapInArrow(join_batches, _FREQUENCIES_SCHEMA)


def _count_pre_tokens(
    pre_tokens: pa.ListArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's distinct pre-tokens and row-sorted (row, pre-token index, count) arrays."""
    encoded = pre_tokens.values.dictionary_encode()
    packed_keys = (
        sizes_to_parent_indices(pre_tokens.value_lengths().to_numpy()) << 32
        | encoded.indices.to_numpy()
    )
    packed_keys, frequencies = np.unique(packed_keys, return_counts=True)
    return encoded.dictionary, packed_keys >> 32, packed_keys & 0xFFFFFFFF, frequencies

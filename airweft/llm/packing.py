"""Pack tokenised documents into fixed-length training sequences.

The pipeline is ``tokenize_and_split``, ``place_pieces``, then ``assemble_sequences``;
``pack_documents`` runs the first two steps. Token ids are stored as little-endian uint32 bytes so
that a trainer can memory-map them directly.

Each row is a separate document, even if its ``doc_id`` is null or duplicated, so all repeats in a
mix are packed. Null or empty text produces only the EOS token, long text spans as many sequences as
needed, and empty input produces no pieces.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from airweft.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    split_batches_by_bytes,
)
from airweft.llm.packing_plan import Combination, plan_sequences
from airweft.llm.tables import configure_arrow_batch_size
from airweft.llm.tokens import BatchTokenizer
from airweft.models.shipping import broadcast
from airweft.session import materialize

SEQUENCE_TOKENS = 2048
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
COPIES_PER_ROW = 64
SLOT_COLUMNS = ["class", "first_rank", "repeats", "first_sequence", "slot"]


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_TOKENS,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split documents longer than ``sequence_length``.

    Returns ``doc_id``, ``start`` (the piece's offset in its document), ``length``, ``doc_tokens``,
    ``ids`` and any ``passthrough_cols``. Executors do not need access to the tokenizer file.
    """
    configure_arrow_batch_size(docs.sparkSession)
    # Broadcast the tokenizer so that each worker reuses it and its cache across tasks.
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = broadcast(docs.sparkSession, BatchTokenizer(tokenizer_json))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            token_ids, offsets = tokenizer.value.encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // sequence_length)
            row_indices, starts = (
                sizes_to_parent_indices(piece_counts),
                concat_ranges(0, piece_counts) * sequence_length,
            )
            lengths = np.minimum(doc_lengths[row_indices] - starts, sequence_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_lengths[row_indices],
                    "ids": to_binary_array(
                        np.insert(token_ids, offsets[1:], eos_id),
                        sizes_to_offsets(lengths),
                    ),
                    **{
                        name: batch[name].take(row_indices) for name in passthrough_cols
                    },
                }
            )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text", *passthrough_cols
    )
    passthrough_ddl = [texts.select(name).schema.toDDL() for name in passthrough_cols]
    return texts.mapInArrow(
        tokenize_batches, ", ".join([PIECE_SCHEMA, *passthrough_ddl])
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Return placed pieces with their ``ids`` and a zero-based ``copy`` index for duplicate rows.

    Token ids take twice the space of their text, so placement uses only lengths. The placements are
    then joined back to the deduplicated texts, which are tokenised again in the tasks that write
    their pieces.
    """
    tokenize_args = tokenizer_path, eos_id, sequence_length
    digest = "unhex(sha2(concat_ws(':', xxhash64(doc_id), text), 256)) AS digest"
    texts = docs.selectExpr("doc_id", "text", digest)
    placed = place_pieces(
        tokenize_and_split(texts, *tokenize_args, ["digest"]).drop("ids"),
        sequence_length,
    )
    copy_window = Window.partitionBy("digest", "start").orderBy("sequence_id", "offset")
    placed = placed.withColumn("copy", F.row_number().over(copy_window) - 1)
    placement = struct("start", struct("sequence_id", "offset", "copy").alias("at"))
    placements = placed.groupBy("digest", expr(f"copy DIV {COPIES_PER_ROW}")).agg(
        collect_list(placement).alias("places")
    )
    distinct_texts = texts.repartition("digest").dropDuplicates(["digest"])
    pieces = tokenize_and_split(
        distinct_texts.join(placements, "digest"), *tokenize_args, ["places"]
    )
    piece_placements = "inline(filter(places, place -> place.start = start).at)"
    return pieces.selectExpr("*", piece_placements).drop("places")


def place_pieces(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_TOKENS,
    max_depth: int = 4,
    max_length_classes: int = 256,
) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and ``offset``, leaving no gaps between pieces.

    Lengths are rounded up into at most ``max_length_classes`` classes, and only their histogram is
    collected to the driver. The plan combines up to ``max_depth`` classes per sequence, or more for
    leftover pieces. The n-th piece of a class is assigned to the n-th slot of that class. Pieces of
    equal length are ordered by a content hash, so the result is deterministic. All columns of
    ``pieces`` are preserved.
    """
    num_classes = min(max_length_classes, sequence_length)
    df = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("piece"),
            expr(f"(length * {num_classes} - 1) DIV {sequence_length} + 1").alias(
                "class"
            ),
            xxhash64("*").alias("draw"),
        )
    )
    histogram = np.zeros(num_classes + 1, np.int64)
    for length_class, count in (
        df.groupBy(least("class", lit(num_classes + 1))).count().collect()
    ):
        if not 0 < length_class <= num_classes:
            raise ValueError(
                f"Every piece needs a length of at most {sequence_length}."
            )
        histogram[length_class] = count
    slots = _build_slot_table(pieces.sparkSession, plan_sequences(histogram, max_depth))
    ranked = _rank_within_class(df, salts=math.isqrt(histogram.max()) + 1)
    # Safe to broadcast: the plan's size depends only on the number of classes.
    placed = ranked.join(F.broadcast(slots), "class")
    placed = placed.filter(
        "rank >= first_rank AND rank < first_rank + repeats"
    ).selectExpr("piece", "slot", "first_sequence + rank - first_rank AS sequence_id")
    cumulative_length = F.sum("piece.length").over(
        Window.partitionBy("sequence_id").orderBy("slot")
    )
    return placed.select(
        "piece.*",
        "sequence_id",
        (cumulative_length - col("piece.length")).alias("offset"),
    )


def assemble_sequences(
    placed: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``ids``, and piece ``doc_ids`` and ``offsets``.

    ``ids`` is padded to ``sequence_length``, unless ``n_tokens`` is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = placed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    concatenated_ids = "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids))"
    padded_bytes = f"int(4 * if(bit_count(n_tokens) = 1, n_tokens, {sequence_length}))"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        f"rpad({concatenated_ids}, {padded_bytes}, X'{pad_id.to_bytes(4, 'little').hex()}') AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _rank_within_class(df: DataFrame, salts: int) -> DataFrame:
    """Add a zero-based ``rank`` per class, salting to avoid sending a whole class to one task."""
    df = df.withColumn("salt", pmod("draw", lit(salts)))
    rank_offset = F.sum("count").over(
        Window.partitionBy("class").orderBy("salt")
    ) - col("count")
    salt_offsets = (
        df.groupBy("class", "salt")
        .count()
        .select("class", "salt", rank_offset.alias("earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("class", "salt").orderBy("draw")
    )
    df = df.join(salt_offsets.hint("shuffle_hash"), ["class", "salt"])
    return df.withColumn("rank", col("earlier") + row_number - 1)


def _build_slot_table(spark: SparkSession, plan: Counter[Combination]) -> DataFrame:
    """Map each slot of each combination to the rank range that fills it in consecutive sequences."""
    slots, next_rank, next_sequence = [], Counter(), 0
    for combination, repeats in sorted(plan.items(), reverse=True):
        for slot, length_class in enumerate(combination):
            slots.append(
                (length_class, next_rank[length_class], repeats, next_sequence, slot)
            )
            next_rank[length_class] += repeats
        next_sequence += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), SLOT_COLUMNS))

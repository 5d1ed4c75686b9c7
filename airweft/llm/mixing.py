"""Mix data sources to target weights using Sainte-Lague apportionment in pure Spark SQL.

The mix consists of equal-sized blocks of tokens, where a token is a word. The highest-quotient
method allocates blocks to sources, then each source's blocks to its shards. Each shard treats its
documents, in seeded order, as a circular buffer and reads its quota of consecutive blocks from a
seeded starting block, wrapping around when it must repeat data. A shard therefore splits at most
two documents.

Each shard holds about the square root of its source's document count, so neither a skewed source
nor its shard list overloads a task. Only the table with one row per source runs in a single task.

Each row is a separate document, even if its ``doc_id`` is null or duplicated. A null source is
treated like any other source. Null, empty or blank text has size 0 and is never selected, long text
is counted in full, ties go to the earlier source or shard, and empty input produces an empty mix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from airweft.llm.tables import join_lookup
from airweft.llm.words import WORD_PATTERN
from airweft.session import materialize

MIN_SHARD_DOCUMENTS = 256
# Reduce the block size until the smallest target spans this many blocks, to limit rounding error.
MIN_BLOCKS_PER_SOURCE = 500


@dataclass(frozen=True)
class MixConfig:
    """Settings for a data mix.

    The token budget is ``share`` times the total input tokens, and each document is used at most
    ``max_repeats`` times.
    """

    share: float = 1.5
    max_repeats: int = 2
    max_block_tokens: int = 2048
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or self.max_repeats < 1 or self.max_block_tokens < 1:
            raise ValueError(
                "The share may not be negative; repeats and blocks must be positive."
            )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(
        lit([float(value) for value in weight_cycle]), source_index % len(weight_cycle)
    )
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how much of each document the mix selects, ignoring extra columns in ``docs``.

    ``weights`` has one ``source, weight`` row per source; sources without a positive weight are
    not selected. Returns ``doc_id``, ``size``, ``source_size``, ``target`` (the source's token
    target), ``taken`` (selected tokens, including repeats), ``source`` and ``copies`` (the number
    of times the document's middle token is selected).
    """
    columns = "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    return _select_documents(docs, weights, config).select(*columns)


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mix as whole documents, repeating each row ``copies`` times with all its columns."""
    selected = _select_documents(
        docs, weights, config, struct("*").alias("row")
    ).filter("copies > 0")
    return selected.selectExpr("row", "explode(sequence(1, copies))").select("row.*")


def compute_capped_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's token ``target`` by weight, redistributing any excess over its cap.

    This is water-filling: sources reach their caps in order of cap / weight. Assuming that a prefix
    of them is capped gives a tokens-per-weight level for the rest; the highest level is correct.
    """
    global_window = Window.partitionBy()
    weight = col("weight")
    cap = when(weight > 0, col("source_size") * config.max_repeats).otherwise(0)
    asc_window = Window.orderBy(try_divide(cap, weight), "source")
    capped_tokens = (
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    desc_window = Window.orderBy(try_divide(cap, weight).desc(), desc("source"))
    uncapped_weight = F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    budget = F.sum("source_size").over(global_window) * float(config.share)
    levels = sources.withColumn(
        "level", try_divide(budget - capped_tokens, uncapped_weight)
    )
    target = least(cap.cast("double"), weight * F.max("level").over(global_window))
    return levels.withColumn("target", target).drop("level")


def apportion_sainte_lague(
    parties: DataFrame, group_cols: Sequence[str], party_col: str
) -> DataFrame:
    """Add ``seats`` by allocating each group's ``house`` total to the highest quotients.

    The quotient is ``votes / (2 * seats + 1)``. A party's seats are bounded by its rounded share of
    ``house`` plus or minus half the number of parties. Only quotients within those bounds are
    generated and ranked, a few per party regardless of ``house``. Ties are broken by ``party_col``
    ascending, nulls last.
    """
    group_window = Window.partitionBy(*group_cols)
    vote_share = coalesce(
        try_divide("votes", F.sum("votes").over(group_window)), lit(0.0)
    )
    margin = count("*").over(group_window) / 2
    bounded = parties.withColumns(
        {
            "certain": greatest(lit(0), floor(vote_share * (col("house") - margin))),
            "possible": ceil(vote_share * (col("house") + margin)),
        }
    ).withColumn("contested", col("house") - F.sum("certain").over(group_window))
    quotients = bounded.withColumn("held", explode(sequence("certain", "possible")))
    rank_window = group_window.orderBy(
        expr("votes / (2 * held + 1)").desc(), asc_nulls_last(party_col)
    )
    wins_seat = (row_number().over(rank_window) <= col("contested")) & (
        col("votes") > 0
    )
    seats = (first("certain") + count_if("wins")).alias("seats")
    return quotients.withColumn("wins", wins_seat).groupBy(*parties.columns).agg(seats)


def compute_shard_quotas(
    shards: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute a ``quota``, in blocks of ``block`` tokens, for each ``source, shard, shard_size``."""
    global_window = Window.partitionBy()
    sources = shards.groupBy("source").agg(F.sum("shard_size").alias("source_size"))
    weights = weights.selectExpr("source AS weighted", "double(weight) AS weight")
    sources = sources.join(weights, expr("source <=> weighted"), "left").selectExpr(
        "source", "source_size", "greatest(nanvl(weight, 0D), 0D) AS weight"
    )
    min_target = F.min(nullif("target", lit(0.0))).over(global_window)
    block_size = least(
        floor(min_target / MIN_BLOCKS_PER_SOURCE), lit(config.max_block_tokens)
    )
    sources = compute_capped_targets(sources, config).withColumn(
        "block", greatest(block_size, lit(1))
    )
    total_blocks = F.round(F.sum("target").over(global_window) / col("block")).cast(
        "long"
    )
    sources = sources.withColumns({"votes": col("target"), "house": total_blocks})
    sources = apportion_sainte_lague(sources, [], "source").selectExpr(
        "source", "source_size", "target", "block", "seats AS house"
    )
    shards = join_lookup(shards, materialize(sources), "source")
    shards = apportion_sainte_lague(
        shards.withColumn("votes", col("shard_size")), ["source"], "shard"
    )
    return shards.withColumnRenamed("seats", "quota").drop("votes", "house")


def _select_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig, *passthrough_cols: Column
) -> DataFrame:
    shard_counts = (
        docs.groupBy("source")
        .count()
        .selectExpr(
            "source",
            f"ceil(count / greatest(sqrt(count), {MIN_SHARD_DOCUMENTS})) AS shards",
        )
    )
    token_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    row_hash = xxhash64(lit(config.seed), "doc_id", "text")
    df = docs.select(
        "doc_id",
        "source",
        token_count.alias("size"),
        row_hash.alias("draw"),
        *passthrough_cols,
    )
    df = join_lookup(df, materialize(shard_counts), "source")
    df = df.withColumn("shard", pmod("draw", "shards"))
    shards = materialize(
        df.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    )

    first_block = (
        f"pmod(xxhash64({config.seed}, source, shard), shard_size DIV block + 1)"
    )
    quotas = compute_shard_quotas(shards, weights, config).selectExpr(
        "struct(source, shard) AS ring",
        "source_size",
        "target",
        "greatest(shard_size, 1) AS ring_size",
        f"block * {first_block} AS first_token",
        f"least(block * quota, {config.max_repeats} * shard_size) AS tokens",
    )
    shard_window = Window.partitionBy("ring").orderBy("draw", "doc_id", "size")
    token_offset = F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("size")
    df = df.withColumn("ring", struct("source", "shard"))
    df = df.join(quotas.hint("shuffle_hash"), "ring").withColumn("place", token_offset)
    return df.withColumns(
        {
            "taken": _count_selected_tokens("place", "size"),
            "copies": _count_selected_tokens("(place + size DIV 2)", "least(size, 1)"),
        }
    )


def _count_selected_tokens(offset: str, size: str) -> Column:
    """Count selected tokens, with repeats, in ``[offset, offset + size)`` of the circular buffer."""

    def count_before(position: str) -> str:
        partial_pass = f"greatest(0, least({size}, {position} % ring_size - {offset}))"
        return f"({position} DIV ring_size * {size} + {partial_pass})"

    return expr(
        f"{count_before('(first_token + tokens)')} - {count_before('first_token')}"
    )

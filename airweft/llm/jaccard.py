"""Exact Jaccard similarity self-join of documents over their word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each rare shingle's *anchor* is the first document that contains it. Similar documents share a
   rare shingle and have similar sizes, so they fall in the same *cell*, keyed by anchor and size band.
3. Cells are partitioned into *tiles* of bounded size. Within a tile, hashed bitmaps give an upper
   bound on each overlap, and only the remaining candidate pairs are intersected as sorted arrays.
4. Each block of a large cell is first compared with itself and with the cell's leader, its most
   typical document. Documents connected to the leader are marked ``settled``, and pairs of settled
   blocks are skipped. This keeps the cost of a large near-duplicate cluster linear, not quadratic.
5. A document is marked ``loose`` in a cell if its count of rarer shingles exceeds its half of the
   difference allowed between two similar sets. Pairs of loose blocks are also skipped, which gives
   the same saving for documents generated from one template.

Shingles are compared by 64-bit hashes. For all functions in this module: null, empty or blank text
has no shingles and matches nothing; text shorter than a shingle counts as one shingle; long text is
not truncated; rows that share a ``doc_id`` are deduplicated to the maximum text; rows with a null
``doc_id`` are excluded; other columns are ignored; and empty input produces empty output.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    every,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from airweft.llm.bitmap_tile import Tile
from airweft.llm.components import connected_components
from airweft.llm.rare_shingles import build_shingle_profiles
from airweft.llm.tables import (
    Materializer,
    deduplicate_by_doc_id,
    scratch_tables,
    with_group_aggregates,
)
from airweft.llm.words import shingle_sets
from airweft.session import materialize

CELL_KEYS = ("anchor", "band")
TILE_KEYS = (*CELL_KEYS, "low_block", "high_block")
OUTCOME_SCHEMA = """
    anchor long, band int, doc_id long, n_shingles long,
    is_split boolean, loose boolean, settled boolean, partners array<long>"""
# Minimum shingle count per document when sizing blocks, which bounds the documents per tile.
MIN_DOCUMENT_WEIGHT = 256
# Block kinds in a split cell, each mapped to the inclusive range of kinds it must be compared with.
KINDS = {
    "loose AND NOT settled": (1, 2),
    "NOT loose AND NOT settled": (0, 3),
    "NOT loose AND settled": (0, 1),
    "loose AND settled": (1, 1),
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Documents match if the similarity of their ``shingle_words``-word shingles is at least
    ``threshold``. A tile holds two blocks of about ``block_shingles`` shingles each; the block
    size does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_shingles: int = 250_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]."
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_similarity_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a connected component of the similarity graph.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.
    """
    with scratch_tables(docs.sparkSession) as materializer:
        profiles, classes, edges = _similarity_join(
            docs, config, materializer, every_link=False
        )
        roots = connected_components(edges, materializer).withColumnRenamed(
            "node", "class_id"
        )
        members = profiles.join(
            classes.join(roots, "class_id", "left"), "copy_of", "left"
        )
        component_id = coalesce("root", "class_id", "doc_id").alias("component_id")
        return materialize(members.select("doc_id", "n_shingles", component_id))


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's equivalence class.

    A class groups documents with identical shingle sets and is identified by its smallest id. Pairs
    have a ``class_id`` and a smaller ``partner_id``; membership rows have
    ``doc_id, n_shingles, class_id``. The number of pairs is quadratic in the size of a
    near-duplicate cluster; ``find_similarity_components`` avoids enumerating them.
    """
    with scratch_tables(docs.sparkSession) as materializer:
        profiles, classes, edges = _similarity_join(
            docs, config, materializer, every_link=True
        )
        members = profiles.join(classes, "copy_of", "left").select(
            "doc_id", "n_shingles", coalesce("class_id", "doc_id").alias("class_id")
        )
        return materialize(
            edges.toDF("class_id", "partner_id").distinct()
        ), materialize(members)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest ``doc_id`` in each component.

    Rows with a null ``doc_id`` cannot be ranked and are all kept.
    """
    representatives = find_similarity_components(docs, config).filter(
        "doc_id = component_id"
    )
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        representatives, "doc_id", "semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"))
    )
    deduplicated = (
        rows.withColumn("place", row_number).filter("place = 1").select("row.*")
    )
    return deduplicated.union(docs.filter("doc_id IS NULL"))


def _similarity_join(
    docs: DataFrame,
    config: SimilarityConfig,
    materializer: Materializer,
    every_link: bool,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document profiles, the ``copy_of`` to class mapping, and edges between classes."""
    texts = deduplicate_by_doc_id(docs)
    profiles = materializer(
        build_shingle_profiles(texts, config.shingle_words, config.ratio)
    )
    sets = profiles.filter("set_digest IS NOT NULL")
    classes = with_group_aggregates(
        sets, ["set_digest"], "doc_id", F.min("doc_id").alias("class_id")
    )
    classes = materializer(classes.select("copy_of", "class_id"))
    representatives = sets.join(classes.filter("copy_of = class_id"), "copy_of", "semi")

    def compare_tiles(assignments: DataFrame) -> DataFrame:
        tiles = assignments.join(sets.select("doc_id", "text"), "doc_id").groupBy(
            *TILE_KEYS
        )
        results = tiles.applyInArrow(
            lambda tile: _compare_tile(tile, config, every_link), OUTCOME_SCHEMA
        )
        return materializer(results)

    cells = materializer(_assign_cells(representatives, config.ratio))
    results = compare_tiles(_build_intra_block_tiles(cells, config.block_shingles))
    split = results.filter("is_split")
    if not split.filter("NOT settled").isEmpty():
        results = results.union(
            compare_tiles(_tiles_across_blocks(split, config.block_shingles))
        )
    profiles = profiles.withColumn("copy_of", coalesce("copy_of", "doc_id"))
    return profiles, classes, results.select("doc_id", explode("partners"))


def _assign_cells(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to a cell per anchor, in its size band and those of possible smaller matches."""
    postings = sets.selectExpr("*", "posexplode(rarest) AS (place, shingle)")
    postings = postings.selectExpr(
        "doc_id", "n_shingles", "shingle", "n_private + place AS rarer"
    )
    shingle_aggs = F.min("doc_id").alias("anchor"), count("*").alias("holders")
    anchored = with_group_aggregates(
        postings, ["shingle"], "doc_id", *shingle_aggs, having="holders > 1"
    )
    min_match_size = (
        f"greatest(1, n_shingles * {threshold.numerator} DIV {threshold.denominator})"
    )
    bands = expr(f"sequence(length(bin({min_match_size})), length(bin(n_shingles)))")
    members = anchored.groupBy("anchor", "doc_id", "n_shingles").agg(
        F.min("rarer").alias("rarer")
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    is_loose = (
        col("rarer") * max_diff_ratio.denominator
        > col("n_shingles") * max_diff_ratio.numerator
    )
    return members.select("*", is_loose.alias("loose"), explode(bands).alias("band"))


def _block_count(block_shingles: int, condition: str = "true") -> Column:
    doc_weight = expr(
        f"if({condition}, greatest(n_shingles, {MIN_DOCUMENT_WEIGHT}), 0)"
    )
    return ceil(F.sum(least(doc_weight, lit(block_shingles))) / block_shingles)


def _build_intra_block_tiles(cells: DataFrame, block_shingles: int) -> DataFrame:
    """Build one tile per block, replicating each cell's leader to all of its blocks.

    The leader is the document with the lowest fraction of rarer shingles.
    """
    cells = with_group_aggregates(
        cells,
        CELL_KEYS,
        "doc_id",
        count("*").alias("members"),
        _block_count(block_shingles).alias("blocks"),
        expr("min_by(doc_id, struct(rarer / n_shingles, doc_id))").alias("leader"),
        every("loose").alias("all_loose"),
        having="members > 1 AND NOT all_loose",
    )
    block_ids = "if(doc_id = leader, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    return cells.selectExpr(
        *CELL_KEYS,
        "doc_id",
        "blocks > 1 AS is_split",
        "loose",
        "doc_id = leader AS settled",
        f"explode({block_ids}) AS block",
    ).withColumns({"low_block": col("block"), "high_block": col("block")})


def _tiles_across_blocks(split: DataFrame, block_shingles: int) -> DataFrame:
    """Reassign documents to blocks by kind and build a tile for each block pair to compare."""
    member_cols = *CELL_KEYS, "doc_id", "is_split", "loose", "settled"
    block_counts = array(
        *(_block_count(block_shingles, condition) for condition in KINDS)
    ).alias("counts")
    members = split.select(*member_cols, "n_shingles").distinct()
    cells = with_group_aggregates(members, CELL_KEYS, "doc_id", block_counts)

    def get_block_offset(kind: int) -> Column:
        return sum((col("counts")[i] for i in range(kind)), lit(0))

    block_cases, other_block_cases = [], []
    for kind, (condition, (first_kind, last_kind)) in enumerate(KINDS.items()):
        block_id = get_block_offset(kind) + pmod(
            xxhash64("doc_id"), col("counts")[kind]
        )
        start = get_block_offset(first_kind)
        end = get_block_offset(last_kind + 1)
        block_cases.append(when(expr(condition), block_id))
        other_block_cases.append(
            when(expr(condition) & (start < end), sequence(start, end - 1))
        )
    assignments = cells.select(
        *member_cols,
        coalesce(*block_cases).alias("block"),
        explode(coalesce(*other_block_cases)).alias("other"),
    )
    return assignments.withColumns(
        {"low_block": least("block", "other"), "high_block": greatest("block", "other")}
    )


def _compare_tile(
    rows: pa.Table, config: SimilarityConfig, every_link: bool
) -> pa.Table:
    """Compare the documents in a tile and return each with its ``partners``.

    With ``every_link``, these are all matches with a smaller id. Otherwise, each document links
    only to the first document of its connected component in the tile.
    """
    rows = rows.sort_by("doc_id")
    doc_ids = rows["doc_id"].to_numpy()
    settled = rows["settled"].to_numpy()
    tile = Tile(*shingle_sets(rows["text"], config.shingle_words), config.ratio)
    is_single_block = rows["low_block"][0] == rows["high_block"][0]
    join_sides = (
        np.arange(len(doc_ids)) if is_single_block else rows["block"].to_numpy()
    )
    if every_link:
        edges = tile.all_links(join_sides)
        settled = np.zeros(len(doc_ids), bool)
    else:
        tile.groups[settled] = settled.argmax()
        tile.merge_groups(join_sides)
        edges = [(node, root) for node, root in enumerate(tile.groups) if node != root]
        settled = settled.any() & (tile.groups == tile.groups[settled.argmax()])
    partners = [[] for _ in doc_ids]
    for src, dst in edges:
        partners[src].append(doc_ids[dst])
    return pa.table(
        {
            **{
                name: rows[name] for name in (*CELL_KEYS, "doc_id", "is_split", "loose")
            },
            "n_shingles": tile.sizes,
            "settled": settled,
            "partners": pa.array(partners, pa.list_(pa.int64())),
        }
    )

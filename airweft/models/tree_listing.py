"""Export a boosted model's nodes as a table with binary-heap node numbering."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from airweft.models.model import Model, validate_model_size

LISTING_SCHEMA = """
    tree INT, node INT, cover BIGINT, feature STRING, threshold DOUBLE, gain DOUBLE,
    split_order INT, leaf_value DOUBLE, intercept DOUBLE"""


def list_nodes(spark: SparkSession, model: Model, depth: int) -> DataFrame:
    """List every node position, used or not, down to ``depth`` per tree of a best-first booster.

    The root is node 1, and node n sends rows at or below its threshold to 2n, the others to 2n + 1.
    Unused positions have a ``cover`` of 0. ``split_order`` ranks a tree's splits by creation order.
    """
    trees = model.trees
    levels = trees.splits_by_depth(trees.roots)
    n_positions = 2 ** (depth + 1) - 1
    if len(levels) > depth:
        raise ValueError(f"Model {model.name!r} is deeper than {depth}.")
    validate_model_size(model.name, len(trees.roots) * n_positions)
    heap_ids = np.ones(len(trees.cover), np.int64)
    for splits in levels:
        heap_ids[trees.children[splits]] = 2 * heap_ids[splits, None] + [0, 1]

    nodes = model.nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    row_indices = np.full((len(trees.roots), n_positions), -1)
    row_indices[nodes["tree"].to_numpy(), heap_ids - 1] = np.arange(len(heap_ids))
    padded_nodes = nodes.take(
        pa.array(row_indices.ravel(), mask=row_indices.ravel() < 0)
    )
    tree_ids, positions = np.indices(row_indices.shape, np.int32).reshape(2, -1)
    columns = {
        "tree": tree_ids,
        "node": positions + 1,
        "cover": padded_nodes["cover"].fill_null(0).cast(pa.int64()),
        **{name: padded_nodes[name] for name in ("feature", "threshold", "gain")},
        "split_order": pc.divide(padded_nodes["right_node"], pa.scalar(2, pa.int32())),
        "leaf_value": padded_nodes["leaf_value"],
        "intercept": np.full(row_indices.size, model.intercept),
    }
    return spark.createDataFrame(pa.table(columns), LISTING_SCHEMA)

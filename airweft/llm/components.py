"""Connected components via the alternating large-star/small-star method (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from airweft.llm.tables import Materializer, with_group_aggregates


def connected_components(pairs_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return ``node, root`` for each non-root node, where ``root`` is its component's minimum id.

    ``pairs_df`` has two columns of node ids. The number of iterations is logarithmic in the length
    of the longest path, and no node's adjacency list is ever collected in a single task.
    """
    pairs_df = pairs_df.toDF("a", "b").filter("a != b")
    edges_df = materialize(
        pairs_df.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while not _is_forest_of_stars(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    grouped_edges = _symmetrize_edges(edges_df).groupBy("centre")
    degrees_df = grouped_edges.agg(
        count("*").alias("degree"), F.min("neighbour").alias("smallest")
    )
    return degrees_df.filter("degree > 1 AND smallest < centre").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour = F.min("neighbour").alias("smallest")
    neighbours_df = with_group_aggregates(
        _symmetrize_edges(edges_df), ["centre"], "neighbour", min_neighbour
    )
    larger_neighbours_df = neighbours_df.filter("neighbour > centre")
    return larger_neighbours_df.selectExpr(
        "neighbour AS node", "least(centre, smallest) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    neighbours_df = with_group_aggregates(
        edges_df, ["node"], "root", F.min("root").alias("smallest")
    )
    new_edges_df = neighbours_df.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return new_edges_df.distinct()

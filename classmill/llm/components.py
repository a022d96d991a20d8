"""Distributed connected components for graphs of any size.

Uses the large-star/small-star algorithm from Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The iteration count is logarithmic in the size of the largest component, the edge
count never increases, and a high-degree node's neighbours are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.llm.frames import with_group_aggregates
from classmill.sources.scratch import checkpoint


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    The input is an edge list with two non-null columns. Root nodes have no row in the output.
    """
    oriented_df = pairs_df.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges_df = checkpoint(oriented_df.where("node != root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(_large_star(edges_df)).distinct())
    return edges_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, node, root, root, node) AS (node, other)")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    is_inner = F.expr("count(1) > 1 AND min(other) < node AS is_inner")
    return (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(is_inner)
        .where("is_inner")
        .count()
        == 0
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_group_aggregates(
        _symmetrize_edges(edges_df), "node", "other", ["min(other) AS lowest"]
    )
    return neighbours_df.where("other > node").selectExpr(
        "other AS node", "least(node, lowest) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours_df = with_group_aggregates(
        edges_df, "node", "root", ["min(root) AS lowest"]
    )
    return neighbours_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )

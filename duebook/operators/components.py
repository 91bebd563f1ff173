"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain of n nodes takes about log n iterations, versus n for label propagation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.skew import join_skewed
from duebook.sources.folders import Keep, materialize, scratch_tables


def component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node of its connected component.

    ``edges_df`` has two columns, one per endpoint. Root nodes have no row of their own.
    """
    with scratch_tables(edges_df.sparkSession, "links") as checkpoint:
        graph_df = _canonicalize_edges(edges_df, checkpoint)
        while not _is_star_forest(graph_df):
            graph_df = _canonicalize_edges(
                _small_star(_canonicalize_edges(_large_star(graph_df), checkpoint)),
                checkpoint,
            )
        return materialize(graph_df.toDF("node", "root"), "components")


def _canonicalize_edges(edges_df: DataFrame, checkpoint: Keep) -> DataFrame:
    """Orient edges so that ``node > neighbour``, drop self-loops, deduplicate and checkpoint."""
    endpoints = [
        F.greatest(*edges_df.columns).alias("node"),
        F.least(*edges_df.columns).alias("neighbour"),
    ]
    return checkpoint(edges_df.select(*endpoints).where("node != neighbour").distinct())


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("neighbour", "node"))


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    """Add ``lowest`` to each edge: the minimum of its node and that node's neighbours."""
    min_df = edges_df.groupBy("node").agg(
        F.least(F.min("neighbour"), "node").alias("lowest")
    )
    return join_skewed(edges_df, min_df, ["node"], spread_by=["neighbour"])


def _large_star(edges_df: DataFrame) -> DataFrame:
    larger_neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df)).where(
        "neighbour > node"
    )
    return larger_neighbours_df.select("neighbour", "lowest")


def _small_star(edges_df: DataFrame) -> DataFrame:
    is_min_neighbour = F.col("neighbour") == F.col("lowest")
    relinked_node = F.when(is_min_neighbour, F.col("node")).otherwise(
        F.col("neighbour")
    )
    return _with_min_neighbour(edges_df).select(relinked_node.alias("moved"), "lowest")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges_df).groupBy("node")
    node_stats_df = by_node.agg(
        F.min("neighbour").alias("lowest"), F.count("*").alias("degree")
    )
    return node_stats_df.where("lowest < node AND degree > 1").isEmpty()

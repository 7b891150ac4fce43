"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, least, struct, when

from skygauge.session import IntermediateTables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``'s smallest node.

    Every edge is directed from its larger endpoint to its smaller, and two rewrites alternate
    until the graph is a set of stars (Kiveris et al., "Connected components in MapReduce and
    beyond", 2014). A clique or a star takes one iteration, and a chain of n nodes about log n.
    High-degree nodes are only aggregated or joined to a materialized table, so Spark can split
    the skewed partitions.
    """
    endpoints = (greatest("a", "b").alias("node"), least("a", "b").alias("parent"))
    with IntermediateTables() as tables:
        links = tables.write(edges.filter(col("a") != col("b")).select(*endpoints))
        rewrite, next_rewrite = _shortcut_parents, _merge_parents
        while True:
            min_parents = tables.write(_find_min_parents(links))
            if min_parents.filter("unsettled").isEmpty():
                return tables.keep(min_parents).select(
                    "node", col("lowest").alias("component")
                )
            prev_links, links = links, tables.write(
                rewrite(links, min_parents.drop("unsettled")).distinct()
            )
            tables.release(prev_links, min_parents)
            rewrite, next_rewrite = next_rewrite, rewrite


def _find_min_parents(links: DataFrame) -> DataFrame:
    """Return each node's minimum parent, or the node itself if it has none.

    ``unsettled`` flags nodes that are neither a leaf nor the centre of a star.
    """
    as_child = struct("node", "parent")
    as_parent = struct(col("parent").alias("node"), "parent")
    return (
        links.select(inline(array(as_child, as_parent)))
        .groupBy("node")
        .agg(
            F.min("parent").alias("lowest"),
            (F.min("parent") != F.max("parent")).alias("unsettled"),
        )
    )


def _shortcut_parents(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Link each node to the minimum parent of each of its parents."""
    joined_df = links.join(lowest.toDF("parent", "lowest"), "parent")
    return joined_df.select("node", col("lowest").alias("parent"))


def _merge_parents(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's minimum parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return links.join(lowest, "node").select(
        child.alias("node"), col("lowest").alias("parent")
    )

"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from volkeeper.llm.runtime import Workspace
from volkeeper.operators.keyed import lookup_join


def smallest_reachable(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, ``root``. Roots have no row.

    ``edges_df`` also has the columns ``node`` and ``root``, with ``root <= node``. The edges are
    rewritten by the alternating large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), until each component is a star. The edge count
    never grows, and each iteration halves the length of long paths.
    """
    edges_df = workspace.step(
        edges_df.filter("node != root").select("node", "root").distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = workspace.step(_small_star(_large_star(edges_df)))
    return edges_df


def _get_min_neighbors(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined_df = lookup_join(edges_df, _get_min_neighbors(edges_df, "root"), "root")
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    joined_df = lookup_join(edges_df, _get_min_neighbors(edges_df, "node"), "node")
    return joined_df.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, hangs)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        expr("count(*) > 1 AND any(hangs) AS is_inner")
    )
    return degrees_df.filter("is_inner").count() == 0

"""Compute the connected components of a graph from its edge list.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Long paths shrink by a factor per iteration, the edge
count never grows, and no step collects adjacency lists: each is a min aggregation and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_group_summary
from tallyhouse.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` must have two columns of non-null node IDs. Root nodes get no output row.
    """
    node_columns = edges_df.columns
    directed_edges_df = edges_df.select(
        F.greatest(*node_columns).alias("node"), F.least(*node_columns).alias("parent")
    )
    parent_edges_df = materialize(directed_edges_df.where("node <> parent").distinct())
    while not _is_star_forest(parent_edges_df):
        parent_edges_df = materialize(_small_star(_large_star(parent_edges_df)))
    return parent_edges_df.withColumnRenamed("parent", "root")


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents_df = _min_parents(edges_df).withColumnRenamed("node", "parent")
    return join_group_summary(edges_df, grandparents_df, ["parent"]).selectExpr(
        "node", "nvl(lowest, parent) AS parent"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's minimum parent and attach its other parents to that minimum."""
    return (
        join_group_summary(edges_df, _min_parents(edges_df), ["node"])
        .selectExpr("if(parent = lowest, node, parent) AS node", "lowest AS parent")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a parent has degree one."""
    endpoints_df = edges_df.unpivot([], ["node", "parent"], "end", "id")
    degrees_df = endpoints_df.groupBy("id").agg(
        F.count("*").alias("links"),
        F.bool_or(F.col("end") == "node").alias("has_parent"),
    )
    return degrees_df.where("has_parent AND links > 1").isEmpty()

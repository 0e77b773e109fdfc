"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.sources.scratch import materialize


def _as_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return materialize(df.filter(src != dst).select(*endpoints).distinct())


def _parents(edges: DataFrame) -> DataFrame:
    """Return the parent (smallest neighbour) of each node that has a smaller neighbour.

    ``unsettled`` is true if the node has any neighbour other than its parent.
    """
    symmetric_edges = edges.toDF("node", "other").union(edges.select("low", "high"))
    nodes = symmetric_edges.groupBy("node").agg(
        F.min("other").alias("parent"),
        (F.min("other") != F.max("other")).alias("unsettled"),
    )
    return materialize(nodes.filter(F.col("parent") < F.col("node")))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)``, using each component's smallest node as its ID.

    ``input_edges`` must have two columns of the same orderable type. Root nodes are omitted from
    the result, so left join it and coalesce ``component`` with the node itself. Self-loops and
    edges with a null endpoint are ignored.

    Each iteration points every node at its grandparent and moves all other edges to the parents
    of their endpoints (Liu and Tarjan, 2019), until every component is a star. A path graph
    converges in O(log n) iterations. The edges of high-degree nodes are partially aggregated
    before the shuffle, and join inputs are materialized so that Spark can split skewed partitions.
    """
    edges = _as_edges(input_edges.toDF("one", "other"), F.col("one"), F.col("other"))
    while True:
        parents = _parents(edges)
        pointers = parents.select("node", "parent")
        if parents.filter("unsettled").isEmpty():
            return pointers.toDF("node", "component")
        edges_with_parents = edges.join(
            pointers.toDF("high", "above_high"), "high"
        ).join(pointers.toDF("low", "above_low"), "low", "left")
        is_parent_edge = F.col("low") == F.col("above_high")
        edges = _as_edges(
            edges_with_parents,
            F.when(is_parent_edge, F.col("high")).otherwise(F.col("above_high")),
            F.coalesce("above_low", "low"),
        )

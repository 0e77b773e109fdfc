"""Shortest paths in a graph where nodes are adjacent if they share a group."""

import heapq
import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from martwright.operators.joins import skew_join
from martwright.sources.scratch import materialize

TILE_ROWS = 200_000


def _search_tile(tile: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm within one tile and return the nodes whose distance improved."""
    nodes, groups, known_hops = (
        tile[name].to_pylist() for name in ("node", "group", "hops")
    )
    node_groups = defaultdict(list)
    members = defaultdict(list)
    for node, group in zip(nodes, groups):
        node_groups[node].append(group)
        members[group].append(node)
    distances = {
        node: hops for node, hops in zip(nodes, known_hops) if hops is not None
    }
    updates = {}
    heap = sorted((hops, node) for node, hops in distances.items())
    while heap:
        hops, node = heapq.heappop(heap)
        for neighbour in (
            member for group in node_groups[node] for member in members.pop(group, ())
        ):
            if hops + 1 < distances.get(neighbour, math.inf):
                distances[neighbour] = updates[neighbour] = hops + 1
                heapq.heappush(heap, (hops + 1, neighbour))
    schema = tile.select(["node", "hops"]).schema
    return pa.table([list(updates), list(updates.values())], schema=schema)


def _group_by_tile(
    memberships: DataFrame, distances: DataFrame, num_tiles: int
) -> GroupedData:
    """Hash-partition memberships into tiles, along with their known distances.

    Each group's member with the lowest known distance is replicated to every tile with that group.
    """
    bucket = F.pmod(F.xxhash64("node", "group"), F.col("pieces"))
    tiled = memberships.withColumn(
        "tile", F.pmod(F.xxhash64("component", bucket), F.lit(num_tiles))
    )
    with_distances = materialize(skew_join(tiled, distances, ["node"], "left"))
    split_df = with_distances.filter(F.col("pieces") > 1)
    nearest = (
        split_df.dropna()
        .groupBy("group")
        .agg(F.min(F.struct("hops", "node")).alias("nearest"))
    )
    replicas = split_df.select("tile", "group").distinct().join(nearest, "group")
    replicas = replicas.select("tile", "group", "nearest.*")
    return with_distances.select(replicas.columns).union(replicas).groupBy("tile")


def hops_from(
    sources: DataFrame, memberships: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``(node, hops)``, the shortest distance from any source to each reachable node.

    ``memberships`` is ``(node, group, component)``. Groups are never expanded into pairwise edges.
    Each component is split into buckets of about ``tile_rows`` rows, and each iteration searches
    within the buckets, starting from the distances known so far. A single-bucket component
    finishes in one iteration regardless of path length; larger ones iterate until no distance
    improves.
    """
    memberships = memberships.toDF("node", "group", "component")
    distances = sources.toDF("node").distinct().withColumn("hops", F.lit(0))
    sizes = memberships.groupBy("component").agg(
        F.ceil(F.count("*") / tile_rows).alias("pieces")
    )
    active = materialize(skew_join(memberships, materialize(sizes), ["component"]))
    active_count = active.count()
    while active_count:
        tiles = _group_by_tile(active, distances, math.ceil(active_count / tile_rows))
        updates = materialize(
            tiles.applyInArrow(_search_tile, distances.schema.toNullable())
        )
        distances = materialize(
            distances.union(updates).groupBy("node").agg(F.min("hops").alias("hops"))
        )
        active = active.filter(F.col("pieces") > 1)
        active_count = 0 if updates.isEmpty() else active.count()
    return distances

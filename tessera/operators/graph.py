"""Connected components of large graphs as iterated joins.

Alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), until the edge
set stops changing; then every node points at the smallest node of its
component. Each round is a few aggregations and joins, with lineage cut by a
checkpoint; the number of rounds grows with the logarithm of the graph size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.skew import join_per_key
from tessera.session import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    mins = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    out = both.where(F.col("v") > F.col("u")).join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    lower = both.where(F.col("v") < F.col("u"))
    mins = lower.groupBy("u").agg(F.min("v").alias("m"))
    out = lower.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        mins.select("u", F.col("m").alias("v"))
    )
    return out.where(F.col("u") != F.col("v")).distinct()


def _summary(edges: DataFrame) -> tuple:
    """Number and hash sums of the edges: equal when no edge was added or removed."""
    halves = F.xxhash64("u", "v"), F.xxhash64("v", "u")
    return tuple(edges.agg(F.count("*"), *[F.sum(h.cast("decimal(38,0)")) for h in halves]).first())


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` with component the smallest node id of the node's component.

    ``nodes`` has column ``node``; ``edges`` has columns ``u`` and ``v`` (undirected).
    """
    checkpoint_root(nodes.sparkSession)
    current = edges.select("u", "v").where(F.col("u") != F.col("v")).distinct().checkpoint()
    before = _summary(current)
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        after = _summary(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    parents = current.groupBy("u").agg(F.min("v").alias("component"))
    return nodes.join(parents, nodes["node"] == parents["u"], "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )


def shared_device_groups(logins: DataFrame) -> DataFrame:
    """``(user_id, group_id, group_size)``: users linked through shared device numbers.

    A device links its users through a star to its smallest user, so no
    pairs of users are ever formed.
    """
    from tessera.functions.text import has_text

    used = logins.where((F.col("user_id") > 0) & has_text(F.col("device_number"))).select("user_id", "device_number")
    pairs = used.distinct()
    hubs = pairs.groupBy("device_number").agg(F.min("user_id").alias("hub"), F.count("*").alias("n"))
    edges = join_per_key(pairs, hubs, "device_number", "n", "user_id").select(F.col("user_id").alias("u"), F.col("hub").alias("v"))
    nodes = pairs.select(F.col("user_id").alias("node")).distinct()
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count("*").alias("group_size"))
    return join_per_key(comp, sizes, "component", "group_size", "node").select(
        F.col("node").alias("user_id"), F.col("component").alias("group_id"), F.col("group_size").cast("bigint")
    )

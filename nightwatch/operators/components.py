"""Connected components of a graph given as an edge DataFrame.

Implements the alternating large-star / small-star algorithm (Kiveris et
al., "Connected Components in MapReduce and Beyond", SoCC 2014).  Every step
is a grouped minimum and a join, and no node's neighbourhood has to fit in
one task.  The minima are stored before the join, so both of its sides come
from a shuffle of their own and Spark can split the partition of a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightwatch.session import store


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = store(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "neighbours")
    return both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = store(edges.groupBy("u").agg(F.min("v").alias("m")), "neighbours")
    out = edges.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.unionByName(low.select("u", F.col("m").alias("v"))).where("u != v").distinct()


def _signature(edges: DataFrame) -> tuple:
    """Row count and order-free checksums that change when the edge set does."""
    key = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.bit_xor(key), F.sum(F.pmod(key, F.lit(2**31)))).first())


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has column ``node``; ``edges`` has columns ``u`` and ``v``
    (undirected; self-loops ignored).  Returns ``node`` and ``component``.
    Rounds repeat until the edge set stops changing, which takes about the
    logarithm of the longest path; labels are always complete.
    """
    e = store(edges.select(F.greatest("u", "v").cast("long").alias("u"), F.least("u", "v").cast("long").alias("v"))
              .where("u != v").distinct(), "edges")
    before, now = None, _signature(e)
    while now != before and now[0]:
        e = store(_small_star(store(_large_star(e), "edges")), "edges")
        before, now = now, _signature(e)
    # After convergence every edge points from a node to its component's root.
    labels = e.select(F.col("u").alias(node), F.col("v").alias("component"))
    return (nodes.select(node).distinct().join(labels, node, "left")
            .select(node, F.coalesce(F.col("component"), F.col(node)).alias("component")))

"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _neighbour_minimum(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with ``low``, the least of u and all its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(least.select("u", F.least("u", "low").alias("low")), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the least node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _neighbour_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the least of them."""
    tied = _neighbour_minimum(edges)
    return (tied.select("u", F.col("low").alias("v")).union(tied.select(F.col("v").alias("u"), F.col("low").alias("v")))
            .where("u != v").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (two integer columns) to its component.

    Returns ``node`` and ``root``, the least node of the component, for all
    nodes but the roots themselves.  Alternates large-star and small-star
    steps until the edges no longer change; every step keeps at most as many
    edges as it was given, and a node with very many neighbours is handled by
    partial aggregates and splittable joins.  Each round is checkpointed, so
    a lost executor repeats one round at most.
    """
    a, b = edges.columns
    edges = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
             .checkpoint())
    seen = None
    while True:
        state = edges.agg(F.count("u"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
        edges = _small_star(_large_star(edges)).checkpoint()

"""Distributed union-find: connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.frames import written


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component`` of every node on an edge; the component is its least node.

    Edges are rewired towards each neighbourhood's least node, first from larger
    neighbours and then from smaller ones, until each component is a star.  A
    minimum per node is all that is ever grouped, so a node with very many
    neighbours is reduced before it is shuffled.  Null ends and loops are ignored;
    an empty edge table has no components.
    """
    now = written(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                  .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                  .distinct(), "edges")
    state = _state(now)
    while state[0]:
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = (both.where("v > u").join(least, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = (larger.join(least, "u").where("v != m")
                   .select(F.col("v").alias("u"), F.col("m").alias("v")))
        now = written(least.select("u", F.col("m").alias("v")).union(smaller).distinct(), "edges")
        before, state = state, _state(now)
        if state == before:
            break
    return (now.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(now.select("v", "v")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal for equal edge tables."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
                 .first())

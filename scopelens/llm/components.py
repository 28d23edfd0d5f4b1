"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hub(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("hub"))


def _state(edges: DataFrame):
    """Equal for equal sets of edges."""
    return edges.agg(F.count("*").alias("edges"), F.bit_xor(F.xxhash64("u", "v"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``).

    The component is its smallest node. Each round ties neighbours to the
    smallest node nearby, first among larger and then among smaller ones, so
    rounds grow with the logarithm of a component's width. Rounds are
    checkpointed; a lost executor costs no more than one round.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    before = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_hub(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "hub").alias("v")).distinct())
        small = large.join(_hub(large), "u")
        after = (small.select(F.col("v").alias("u"), F.col("hub").alias("v")).union(small.select("u", F.col("hub").alias("v")))
                 .where("u <> v").distinct().checkpoint())
        edges, state = after, _state(after)
        if state == before:
            break
        before = state
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct())

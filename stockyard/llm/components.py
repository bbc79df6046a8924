"""Connected components of a graph given as links, without collecting it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; one root per component.

    Each turn gives every node the lowest neighbour within two steps, in an
    order drawn anew by hash, and replaces both ends of each link by it. A star
    shrinks to one node in one turn and a chain by a constant factor, so the
    number of turns grows with the logarithm of the longest path. Links are
    undirected; loops and repeated links are allowed, nulls are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    turns: list[DataFrame] = []
    while not links.isEmpty():
        turns.append(_lowest_near(links, len(turns)).checkpoint())
        low = turns[-1]
        links = (
            links.join(low.select(F.col("node").alias("a"), F.col("root").alias("_a")), "a")
            .join(low.select(F.col("node").alias("b"), F.col("root").alias("_b")), "b")
            .where("_a <> _b")
            .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
            .distinct()
            .checkpoint()
        )
    if not turns:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = turns.pop()
    while turns:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("_later"))
        found = turns.pop().join(later, "root", "left").select("node", F.coalesce("_later", "root").alias("root"))
    return found


def _lowest_near(links: DataFrame, turn: int) -> DataFrame:
    def placed(node: str) -> Column:
        return F.struct(F.xxhash64(node, F.lit(turn)).alias("place"), F.col(node).alias("node"))

    ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = ways.groupBy("a").agg(F.min(placed("b")).alias("low"))
    near = near.select("a", F.least(placed("a"), "low").alias("low"))
    return (
        ways.join(near.select(F.col("a").alias("b"), "low"), "b")
        .groupBy("a")
        .agg(F.min("low").alias("low"))
        .select(F.col("a").alias("node"), F.col("low.node").alias("root"))
    )

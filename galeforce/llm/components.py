"""Connected components of a graph, by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.llm.common import stored


def large_star(pairs: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
    around = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
    return (
        both.join(around, both.high == around.node)
        .where(F.col("low") > F.col("high"))
        .select(F.col("low").alias("high"), F.least("root", "node").alias("low"))
        .distinct()
    )


def small_star(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    around = pairs.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
    moved = (
        pairs.join(around, pairs.high == around.node)
        .where(F.col("low") != F.col("root"))
        .select(F.col("low").alias("high"), F.col("root").alias("low"))
    )
    return moved.unionByName(around.select(F.col("node").alias("high"), F.col("root").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has a link to another.

    ``edges`` has two integer columns, ``a`` and ``b``; order, repeats, loops and
    NULLs don't matter. Returns ``node`` and ``root``; a node without a link to
    another node, or that is its component's root, may be absent.
    """
    pairs = stored(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    state = fingerprint(pairs)
    while True:
        pairs = stored(small_star(large_star(pairs)), "links")
        before, state = state, fingerprint(pairs)
        if state == before:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("root"))


def fingerprint(pairs: DataFrame) -> tuple:
    """Row count and two order-free checksums; equal when no link has moved."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")),
                           F.bit_xor(F.xxhash64("low", "high", F.lit(1)))).first())

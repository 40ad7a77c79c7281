"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.workspace import Workspace


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every node to its smallest neighbour."""
    both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("root"))
    return (
        both.join(smallest, "high")
        .where("low > high")
        .select(F.col("low").alias("high"), F.least("root", "high").alias("low"))
        .distinct()
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect the smaller neighbours of every node, and the node, to the smallest of them."""
    smallest = pairs.groupBy("high").agg(F.min("low").alias("root"))
    return (
        pairs.join(smallest, "high")
        .where("low <> root")
        .select(F.col("low").alias("high"), F.col("root").alias("low"))
        .unionByName(smallest.select("high", F.col("root").alias("low")))
        .distinct()
    )


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """``(node, component)`` for every node on an edge ``(a, b)``; the component is its smallest node.

    Edges may repeat, point either way or join a node to itself; a node that
    has only such a self-edge, or a NULL end, is left out.  Each pass is two
    joins over the remaining edges, whose number never grows, and the number of
    passes follows the logarithm of the longest chain.
    """
    pairs = work.save(
        edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    before = _state(pairs)
    while before[0]:
        closer = work.save(_small_star(_large_star(pairs)))
        work.drop(pairs)
        pairs, after = closer, _state(closer)
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return work.save(pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots))

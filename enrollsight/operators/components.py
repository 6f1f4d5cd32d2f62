"""Connected components of a graph that no single task holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollsight.sources.workspace import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links(a, b)`` to the smallest node it is connected to.

    Returns ``node, root`` with a row for each node that has a link to another
    one; self-links are ignored, repeated links count once.  Each round hangs
    every node's larger neighbours, then every node's smaller ones, on its
    smallest neighbour.  The number of rounds grows with the logarithm of the
    graph's size, the number of links never grows, and every round is written
    to the shared folder, so a lost executor costs one round at most.
    """
    links = (links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = saved(links, "links")
    before = None
    while (now := _digest(links)) != before:
        before = now
        links = saved(_hang_smaller(_hang_larger(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _digest(links: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a round changed anything."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the node's smallest neighbour, or to the node itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return (both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct())


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()

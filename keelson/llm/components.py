"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.frames import settled


def _least_neighbours(links: DataFrame, within: str) -> DataFrame:
    """For each node the least of itself and its neighbours."""
    return settled(links.groupBy("a").agg(F.min("b").alias("least"))).select(
        F.col("a").alias(within), F.least("a", "least").alias("least")
    )


def connected(links: DataFrame) -> DataFrame:
    """The group of every node that has a link: node, root (the least node of the group).

    links has columns a and b.  Each round hangs all larger neighbours of a node on its least
    neighbour, then all smaller ones, until every node hangs on its root.  The rounds grow with
    the logarithm of the longest path; a node with very many links is only ever summed up.
    """
    links = settled(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                  F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = _least_neighbours(both, "node")
        large = both.join(least, F.col("a") == F.col("node")).where("b > a")
        links = large.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        links = settled(links)
        least = _least_neighbours(links, "node")
        small = links.join(least, F.col("a") == F.col("node"))
        links = settled(
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("node", "least"))
            .where("a != b")
            .distinct()
        )
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)

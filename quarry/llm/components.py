"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staged import staged


def _linked_to_lowest(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of a node to the lowest id near it instead: higher ones (``large``) or the node and lower ones."""
    links = links.union(links.select("b", "a")) if large else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    met = links.join(lowest, "a")
    near = met.where("b > a") if large else met.where("b > low")
    moved = near.select(F.col("b").alias("a"), F.col("low").alias("b"))
    return (moved if large else moved.union(lowest)).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) of every node of the links (``a``, ``b``) but the components' lowest, which name them.

    Links are rewired to lower ids until each node is linked to its component's
    lowest alone.  The number of rounds grows with the logarithm of the size.
    """
    links = staged(links.where("a != b").distinct(), "links")
    state = None
    while True:
        links = staged(_linked_to_lowest(_linked_to_lowest(links, True), False), "links")
        now = links.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) AS decimal(38, 0)))")).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now

"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.stored import stored


def _turned(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _least(links: DataFrame, sides: DataFrame) -> DataFrame:
    """Each row of ``sides`` with the least neighbour of its ``a``, itself included."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return sides.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b), component being the least node it reaches.

    Alternates large-star and small-star steps, which pull every node towards
    the least one of its neighbourhood.  Each step is an aggregate and a join
    over the links, whose number never grows, and a handful of rounds is
    enough for chains of any length met in practice (their number grows with
    the logarithm of the chain).
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    digest = lambda rows: tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    state = digest(links)
    while True:
        both = _turned(links)
        large = _least(both, both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        # Every larger node now points at a smaller one; its least target becomes the hub of the others.
        small = _least(large, large)
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(small.select("a", F.col("least").alias("b")))
        links = stored(small.where("a <> b").distinct(), "links")
        now = digest(links)
        if now == state:
            break
        state = now
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return roots.unionByName(roots.select(F.col("component").alias("node"), "component").distinct())

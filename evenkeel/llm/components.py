"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.storage import stored


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.where("a > b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return _distinct_links(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _distinct_links(moved.union(least))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long) that isn't the smallest of its component.

    ``component`` is the smallest node that can be reached. Alternating star contractions
    need about log(n) rounds however long the chains are; each round's links are stored.
    """
    links = stored(_distinct_links(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
    seen = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == seen or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
        links = stored(_small_star(_large_star(links)), "links")

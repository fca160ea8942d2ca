"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from humeur.llm.tables import keep


def _size(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for links ``a``-``b``.

    Links are rewired in turns until each node points at the smallest of its component:
    first every larger neighbour of a node, then every smaller one, is tied to the
    smallest node next to it. Each turn takes two group-bys and joins, whatever the number
    of neighbours, and is kept in the shared folder. The number of turns grows with the
    logarithm of the graph's size. A node without links doesn't appear; a link of a node
    to itself gives it a component.
    """
    links = links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    edges = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _size(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b >= a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = keep(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        after = _size(edges)
        if after == before:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        before = after

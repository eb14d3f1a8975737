"""Connected components of a link table, without ever gathering it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of links (a, b) can reach: columns node, root.

    Each round links every node's neighbours to the smallest of them, first
    only the larger neighbours, then the smaller ones with the node itself.
    The links turn into stars around the smallest nodes after a number of
    rounds that grows with the logarithm of the longest chain.
    """
    links = materialise(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("low").alias("a"), "b").where("a < b").distinct()
        low = large.groupBy("b").agg(F.min("a").alias("low"))
        small = large.join(low, "b")
        small = small.select(F.col("low").alias("a"), "b").union(small.select(F.col("low"), F.col("a"))).where("a < b").distinct()
        new = materialise(small, "links")
        if new.exceptAll(links).isEmpty() and links.exceptAll(new).isEmpty():
            return new.select(F.col("b").alias("node"), F.col("a").alias("root")).union(new.select("a", "a").distinct())
        links = new

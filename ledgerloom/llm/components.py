"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpointed


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (columns ``a`` and ``b``), the smallest node reachable from it.

    Alternates two steps until neither changes a link: each node hands its
    larger neighbours to its smallest one, then each node joins its smaller
    neighbours to the smallest. The links become stars around the smallest
    nodes after a number of rounds that grows with the logarithm of the
    longest path. A hot node costs no more than its number of links, since
    only minima are gathered per node. Every round is checkpointed, so a lost
    executor repeats one round at most. Returns ``node`` and ``component``;
    links from a node to itself are ignored.
    """
    def directed(a: str, b: str) -> DataFrame:
        return links.select(F.col(a).alias("a"), F.col(b).alias("b"))

    def distinct_stored(df: DataFrame) -> tuple[DataFrame, tuple]:
        stored = checkpointed(df.where("a > b").distinct())
        mark = stored.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return stored, tuple(mark)

    links, mark = distinct_stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while mark[0]:
        both = directed("a", "b").union(directed("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        # larger neighbours move to the smallest node around
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = large.distinct()
        # smaller neighbours, the node itself included, move to the smallest of them
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        small = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links, after = distinct_stored(small.union(least.select("a", F.col("m").alias("b"))))
        if after == mark:
            break
        mark = after
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

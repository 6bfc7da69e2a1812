"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tablelearn.llm.common import settled


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to
    its smallest one, then its smaller neighbours are.  Each component ends as a star around
    its smallest node, after few rounds even for long chains.  Minima are aggregated before
    the shuffle, and joins leave nodes with very many links to Spark's skew handling.
    """
    links = settled(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    both = links.union(links.select("b", "a")).distinct()
    state = None
    while True:
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # now every link points from a node to a smaller one
        down = large.where("a <> b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("low"))
        small = down.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        star = settled(least.select("a", F.col("low").alias("b")).union(small).distinct())
        now = star.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        both = star.union(star.select("b", "a")).distinct()
    roots = star.select(F.col("b").alias("a")).distinct()
    members = star.union(roots.select("a", F.col("a").alias("b")))
    return members.select(F.col("a").alias("node"), F.col("b").alias("component"))

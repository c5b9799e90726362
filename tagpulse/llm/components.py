"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for links ``a, b`` (long): the smallest node reachable from each.

    Alternates two steps until nothing changes (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014): hang each node's larger
    neighbours on its smallest one, then its smaller ones.  Only minima and
    links are shuffled, never a node's neighbourhood as one value, and each
    round ends in a reliable checkpoint.  Nodes without links are not listed.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, state = pairs.checkpoint(), None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        pairs = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .where("a != b").distinct())
        least = pairs.groupBy("a").agg(F.min("b").alias("low"))
        pairs = (pairs.join(least, "a").select(F.explode(F.array(
                     F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
                      .select("col.*").where("a != b").distinct().checkpoint())
        now = pairs.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        state = now

"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node with a smaller one in reach.

    ``edges`` has the integer columns ``a`` and ``b``. Alternating large-star
    and small-star steps hang every node on the smallest neighbour known,
    until nothing changes; the number of rounds grows with the logarithm of
    the longest chain. Each round is written to shared storage.
    """
    edges = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("low"))
        large = (both.where("other > node").join(lowest, "node")
                 .select(F.col("other").alias("a"), F.least("low", "node").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest).distinct())
        edges = stored(small, "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.toDF("node", "component")
        before = now

"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (``a``, ``b``).

    Stars are re-hung until nothing changes: each node passes its smallest neighbour on to its
    larger neighbours, then to its smaller ones. Every round is a few shuffles of the links,
    and the number of rounds grows with the logarithm of the longest chain.
    """
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        # Large star: neighbours larger than a node hang on the smallest of its neighbourhood.
        around = edges.select(both.alias("e")).select("e.*")
        lowest = stored(around.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
        hung = around.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Small star: a node and its smaller neighbours hang on the smallest of them.
        hung = stored(hung.distinct(), "large-star")
        lowest = stored(hung.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        joined = hung.join(lowest, "a")
        edges = joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(edges.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "small-star")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

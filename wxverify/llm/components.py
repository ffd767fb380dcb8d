"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxverify.llm.shared import saved


def connected_components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node reachable) for every node of ``links`` (a, b: long).

    Alternates two steps until nothing changes: every node hands its larger neighbours the smallest
    node it knows, then its smaller ones and itself.  The links stay as many as before at most, and
    the number of steps grows with the logarithm of the longest chain.
    """
    spark = links.sparkSession

    def step(edges: DataFrame, larger: bool) -> DataFrame:
        """``edges`` has a > b."""
        if larger:
            both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
            moved = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        else:
            least = edges.groupBy("a").agg(F.min("b").alias("root"))
            moved = edges.join(least, "a").select("b", "root").union(least.select("a", "root")).toDF("a", "b")
        return moved.where(F.col("a") != F.col("b")).distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.xxhash64("b", "a") % 999_983)).first())

    edges = saved(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where(F.col("a") != F.col("b")).distinct(), "links")
    before = state(edges)
    while before[0]:
        edges = saved(spark, step(step(edges, True), False), "links")
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

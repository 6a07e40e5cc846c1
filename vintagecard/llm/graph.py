"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagecard.llm.text import saved


def components(edges: DataFrame, name: str) -> DataFrame:
    """The smallest node of each node's component, for edges ``(a, b)`` of 64-bit ids.

    Returns a row (a, b) for every node a that isn't the smallest of its
    component b.  Alternates two steps until nothing changes: larger neighbours,
    then smaller ones, are linked to a node's least neighbour.  Rounds grow with
    the logarithm of a component's size; no component is gathered anywhere.
    """
    greater = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = saved(edges.where(F.col("a") != F.col("b")).select(*greater).distinct(), name)
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        linked = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        linked = linked.distinct()
        least = linked.groupBy("a").agg(F.min("b").alias("m"))
        relinked = linked.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(relinked.union(least.select("a", F.col("m").alias("b"))).distinct(), name)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.count_distinct("a")).first()
        if now == state and now[0] == now[2]:
            return edges
        state = now

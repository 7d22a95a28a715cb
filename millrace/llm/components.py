"""Connected components over links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.runtime import materialize


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``node, root`` for every linked node: ``root`` is the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b``.  In each round every node hands
    its larger neighbours, then its smaller ones, over to the smallest node it
    knows, until all hang directly on their root.  Rounds grow with the
    logarithm of the longest chain.  Each round is stored, so a lost executor
    costs at most one round.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    for _ in range(max_rounds):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Minima are stored apart from the joins, so that these can split a node with very many links.
        least = materialize(both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m")), "links")
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = materialize(larger.distinct(), "links")
        smallest = materialize(larger.groupBy("u").agg(F.min("v").alias("m")), "links")
        moved = larger.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(moved.union(smallest.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")

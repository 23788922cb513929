"""Graphs held as tables of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.session import shared_root

#: Tasks over which the rows of one node are spread when they are joined.
SPREAD = 32


def _join_spread(many: DataFrame, few: DataFrame, key: str, other: str, how: str) -> DataFrame:
    """Join ``few`` (one row for each ``key``) to ``many``, whose rows of one key are dealt to several tasks by ``other``."""
    dealt = many.withColumn("_part", F.pmod(F.xxhash64(other), F.lit(SPREAD)))
    copies = few.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)).cast("array<bigint>")))
    return dealt.join(copies, [key, "_part"], how).drop("_part")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches over links (``a``, ``b``), as ``node`` and ``component``.

    In each round a node keeps its smallest neighbour as its parent and tells its other ones of it; then nodes
    whose parent has a parent move up to that one. Distances halve, so rounds grow with the logarithm of the
    longest chain. It ends when every node points straight to its group's smallest one. Links with a null end or of
    a node with itself count for nothing. Each round is checkpointed in the session's shared folder.
    """
    shared_root(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct().checkpoint()
    while True:
        lowest = edges.groupBy("node").agg(F.min("parent").alias("low"), F.count("*").alias("parents"))
        others = _join_spread(edges, lowest.where("parents > 1").select("node", "low"), "node", "parent", "inner").where("parent != low")
        tree = lowest.select("node", F.col("low").alias("parent"))
        # Few parents have a parent themselves, as most nodes point to the smallest of their group.
        parents = tree.select("parent").distinct()
        above = tree.select(F.col("node").alias("parent"), F.col("parent").alias("top")).join(parents, "parent")
        lifted = _join_spread(tree, above, "parent", "node", "left").select("node", F.coalesce("top", "parent").alias("parent"), F.col("top").isNotNull().alias("moved"))
        told = others.select(F.col("parent").alias("node"), F.col("low").alias("parent"), F.lit(True).alias("moved"))
        edges = lifted.union(told).groupBy("node", "parent").agg(F.max("moved").alias("moved")).checkpoint()
        if edges.where("moved").isEmpty():
            break
        edges = edges.select("node", "parent")
    roots = edges.select(F.col("parent").alias("node")).distinct()
    return edges.select("node", F.col("parent").alias("component")).union(roots.select("node", F.col("node").alias("component")))

"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of the links (``a``, ``b``).

    Each pass turns every node's links towards its smallest neighbour, first from the larger and then from
    the smaller nodes, until only stars are left. Passes grow with the logarithm of the graph's width, and no
    node's links have to fit in one task. Links with a null end and of a node with itself are left out.
    """
    down = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct().checkpoint()
    known = None
    while True:
        state = down.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
        both = down.union(down.select("to", "node"))
        lowest = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        down = both.join(lowest, "node").where("to > node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        lowest = down.groupBy("node").agg(F.min("to").alias("low"))
        turned = down.join(lowest, "node").where("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        down = turned.union(lowest.select("node", F.col("low").alias("to"))).distinct().checkpoint()
    return down.select("node", F.col("to").alias("component")).union(down.select("to", "to").distinct())

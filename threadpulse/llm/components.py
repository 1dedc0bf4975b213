"""Connected components of a graph by alternating star steps, all in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.tables import staged


def _lowest(edges: DataFrame) -> DataFrame:
    """The smaller of each node and its lowest neighbour, as a table that can be joined
    in pieces where a node has very many neighbours."""
    low = edges.groupBy("u").agg(F.min("v").alias("v"))
    return staged(low.select("u", F.least("u", "v").alias("low")), "star-centres")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node in ``edges`` (columns u, v of type long): (node, component).

    A component is named by its lowest node. Each round points all larger neighbours of a
    node, then all smaller ones, to the lowest node in sight; the number of rounds grows as
    the logarithm of the longest chain. Edges are written between rounds, so that a lost
    executor costs no more than the current step.
    """
    edges = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges, before = staged(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v")).distinct()
        before = state
        both = edges.union(edges.select("v", "u"))
        large = both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = staged(large.where("u != v").distinct(), "edges")
        small = large.join(_lowest(large), "u")
        edges = staged(small.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v")).where("u != v").distinct(), "edges")

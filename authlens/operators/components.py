"""Connected components of a graph too large for one machine.

In each round every node moves to the first node near it, in an order given by
hashes, and edges between nodes that moved together vanish.  In that order long
chains break into short ones, so the number of rounds grows with the logarithm
of the longest chain.  A node with a third of all edges is no burden: the first
neighbour is found by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``edges`` (``a``, ``b``, longs)."""
    edges = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    found = None
    while found is None or not edges.isEmpty():
        ends = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("near")))
        step = ends.groupBy("node").agg(F.min(_ranked("near")).alias("near")).select("node", F.least(_ranked("node"), "near")["id"].alias("next"))
        further = step.select(F.col("node").alias("next"), F.col("next").alias("after"))
        moves = checkpointed(step.join(further, "next").select("node", F.col("after").alias("next")))
        if found is None:
            found = moves.select("node", F.col("next").alias("component"))
        else:
            found = (found.join(moves.withColumnRenamed("node", "component"), "component", "left")
                     .select(found["node"], F.coalesce("next", "component").alias("component")))
        for end in ("a", "b"):
            edges = edges.join(moves.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("next", end)
        edges = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    smallest = found.groupBy("component").agg(F.min("node").alias("smallest"))
    return checkpointed(found.join(smallest, "component").select("node", F.col("smallest").alias("component")))


def _ranked(node: str) -> Column:
    return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("id"))

"""Connected components of a graph kept in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.llm.tables import Stages


def connected_components(stages: Stages, edges: DataFrame) -> DataFrame:
    """(node, component) for every node in ``edges`` (a, b); the component is its smallest node.

    Alternates two rewrites until nothing changes: link a node's larger
    neighbours, then its smaller ones, to its smallest neighbour. The number
    of rounds grows with the logarithm of the longest chain, and a round only
    needs minima per node, so a node with very many neighbours is no burden.
    """
    now = stages.keep(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        now = stages.keep(small.select("a", F.col("m").alias("b")).union(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                          .distinct(), "edges")
        state = now.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(now.select("b", "b").distinct())

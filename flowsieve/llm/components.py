"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.session import materialize


def _to_smallest(edges: DataFrame, near: DataFrame) -> DataFrame:
    """Point every edge's far end at the smallest node among its near end and that node's neighbours."""
    smallest = near.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return edges.join(smallest, "u")


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of ``edges(u, v)``; a component's name is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to the
    smallest node it knows, then its smaller ones. Long chains shrink by a constant factor a
    round. Each round is written to ``folder``, so a lost executor costs one round at most.
    No neighbourhood is gathered anywhere, and a node with very many edges is only ever the
    large side of a join. Loops and repeated edges change nothing.
    """
    edges = materialize(
        edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), f"{folder}/0")
    state, step = None, 0
    while True:
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state, step = now, step + 1
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _to_smallest(large, large)
        edges = materialize(
            small.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("least").alias("v")),
                                           F.struct(F.col("u"), F.col("least").alias("v")))).alias("e"))
            .select("e.*").where("u != v").distinct(), f"{folder}/{step}")

"""Connected components of a large graph by alternating stars.

Every round links all neighbours of a node to the smallest of them. Edges stay
in Spark; only a count and a checksum per round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piilens.session import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour or itself."""
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = edges.unionByName(turned) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    linked = near.join(least, "a")
    out = linked.where("b > a").select("b", "m") if larger else linked.where("b <> m").select("b", "m").unionByName(least.select(F.col("a").alias("b"), "m"))
    return out.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; a component is named by its smallest node."""
    edges = materialize(edges.where("a <> b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = materialize(_star(_star(edges, larger=True), larger=False))
    roots = edges.select("b").distinct()
    return edges.toDF("node", "component").unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("component")))

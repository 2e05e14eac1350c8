"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readykit.session import cut_lineage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours on each node's smallest one: the larger neighbours if `large`, else the smaller ones and the node itself.

    edges: (u, v) with u > v.
    """
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large else edges
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    moved = both.join(least, "u")
    if large:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
    return moved.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge: the smallest node that it reaches.

    edges: two columns of comparable ids, in any direction, repeats and loops
    allowed.  Each round at least keeps every connection, and the graph becomes a
    set of stars after about log2(nodes) rounds.  Nothing but a row count and a
    checksum reaches the driver.
    """
    a, b = edges.columns
    edges = cut_lineage(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct())
    seen = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen or now[0] == 0:
            break
        seen = now
        edges = cut_lineage(_star(_star(edges, large=True), large=False))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())

"""Connected components of an edge table, by alternating star contractions.

Each round links every node's larger neighbours to its smallest neighbour, then every node and
its smaller neighbours to the smallest of them. Edges end as stars around the smallest node of
each component. A round is aggregations and joins only, and its edges are checkpointed, so
neither lineage nor any one task grows with a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.session import work_dir


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """``edges`` has ``u > v``. Rewire towards the smallest neighbour of each ``u``."""
    if larger:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        moved = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        moved = moved.unionByName(least.select("u", F.col("m").alias("v")))
    return moved.where("u > v").distinct()


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for every node with an edge to another one: the smallest node it reaches.

    Null ends and self-loops are ignored; the roots themselves are listed too.
    """
    work_dir(edges.sparkSession)
    edges = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()

    def state(table: DataFrame):
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    before = state(edges)
    while before[0]:
        edges = _stars(_stars(edges, True), False).checkpoint()
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())

"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.sources.sinks import materialize


def _hang_on_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect the neighbours of each node (all larger ones, or the smaller ones and itself) to the smallest."""
    if larger_only:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        both = edges
    least = both.groupBy("u").agg(F.min("v").alias("low")).select(
        F.col("u").alias("at"), F.least("u", "low").alias("low"))
    moved = both.join(least, F.col("u") == F.col("at"))
    if larger_only:
        out = moved.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        out = moved.select(F.col("v").alias("u"), F.col("low").alias("v")).union(
            least.select(F.col("at").alias("u"), F.col("low").alias("v")))
    return out.where("u > v").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``node, component`` for every node with an edge to another; component is the smallest node reached.

    Alternates the large-star and small-star steps of Kiveris et al. (2014):
    every step is a partial aggregate and a join, the number of steps grows
    with the logarithm of the longest path, and a hub of any degree is reduced
    map-side. Null ends and loops are ignored; an empty table gives no rows.
    """
    now = materialize(edges.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct())
    mark = None
    while True:
        new = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new == mark:
            break
        mark = new
        now = materialize(_hang_on_smallest(_hang_on_smallest(now, True), False))
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select("v", "v").distinct())

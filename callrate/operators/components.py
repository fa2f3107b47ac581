"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callrate.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable from each node of ``links`` (``a, b``).

    Alternating stars: every node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones, until each component is one star. The
    number of passes grows with the logarithm of a component's size. Each pass
    is stored, so a lost executor repeats one pass at most.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low")
    edges = materialize(edges.distinct(), "links")
    while not are_stars(edges):
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), "least").distinct()
        lowest = large.groupBy("high").agg(F.min("least").alias("lowest"))
        small = large.join(lowest, "high").select(F.explode(F.array("high", "least")).alias("high"), "lowest")
        edges = materialize(small.where("high > lowest").distinct().toDF("high", "low"), "links")
    roots = edges.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def are_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, or only larger ones."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select("low", F.lit(0), F.lit(1)))
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up + down > 1").isEmpty()

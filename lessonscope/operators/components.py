"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonscope.session import work_dir


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Links each node's neighbours, and the node, to the smallest among them.

    ``edges`` has ``a`` (the node) and ``b`` (a neighbour).
    """
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    smallest = smallest.select("a", F.least("a", "m").alias("m"))
    return edges.join(smallest, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) of every linked node.

    ``edges`` has columns ``a`` and ``b``; nulls and loops are ignored, repeats
    and directions don't matter.  Alternates between pulling larger and smaller
    neighbours to the smallest known one, which takes a number of steps
    logarithmic in the longest chain and never gathers a component in one task.
    Every step is stored, so a lost executor costs no earlier steps.
    """
    work_dir(edges.sparkSession)
    # From here on "a" is the larger end.
    links = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        small = _to_smallest(large)
        links = (small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(small.select("a", F.col("m").alias("b")))
                 .where("a <> b").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = now

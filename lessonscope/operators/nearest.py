"""Exact k-nearest-neighbour label vote on latitude/longitude in degrees.

Labelled points are counted in square grid cells at several resolutions,
each cell edge twice the previous one, up to an edge that spans all the
data.  For each query, the finest resolution whose 3 x 3 block of cells
around the query holds at least k labelled points bounds its k-th nearest
distance by 2.83 cell edges.  Two resolutions coarser, the cell edge is four
times as long, so every labelled point that near lies in the query's 3 x 3
block there: the nearest k among that block's points are the exact answer.
Every query is answered in one candidate pass at its own resolution, with
no cap on candidates.

Points sharing exact coordinates are collapsed first: a query only needs
the k smallest ids at one coordinate, and queries at one coordinate share
their answer.  Per-query candidate lists are cut to k on the map side, and
candidate pairs per query are bounded by the labelled density around it at
its resolution.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonscope.operators.joins import broadcast_if_small
from lessonscope.session import work_dir


def _with_levels(df: DataFrame, levels: int) -> DataFrame:
    return df.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))


def _cells(df: DataFrame, finest: float) -> DataFrame:
    """Cell indices at each row's ``level``; edges are ``finest * 2**level``."""
    edge = F.lit(finest) * F.pow(F.lit(2.0), F.col("level"))
    return (df.withColumn("cx", F.floor(F.col("lat") / edge))
            .withColumn("cy", F.floor(F.col("lon") / edge)))


def _neighbours(df: DataFrame) -> DataFrame:
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    return (df.withColumn("dx", F.explode(steps)).withColumn("dy", F.explode(steps))
            .withColumn("cx", F.col("cx") + F.col("dx"))
            .withColumn("cy", F.col("cy") + F.col("dy")).drop("dx", "dy"))


def _start_cell(entries: DataFrame, k: int, floor: float) -> float:
    """A finest cell edge holding about k labelled entries where they are dense.

    The bulk of the entries (1st to 99th percentile box, so far-off points
    do not inflate it) is divided into cells of k entries each on average.
    """
    q = entries.agg(F.percentile_approx("lat", [0.01, 0.99]).alias("a"),
                    F.percentile_approx("lon", [0.01, 0.99]).alias("o"),
                    F.count(F.lit(1)).alias("n")).first()
    if not q["n"]:
        return floor
    area = max((q["a"][1] - q["a"][0]) * (q["o"][1] - q["o"][0]), floor * floor)
    return max(floor, math.sqrt(area * k / q["n"]) / 4)


def _search_levels(coords: DataFrame, entries: DataFrame, k: int, finest: float,
                   levels: int) -> DataFrame:
    """(lat, lon, level): the resolution at which each query coordinate is settled."""
    counts = (_cells(_with_levels(entries.select("lat", "lon"), levels), finest)
              .groupBy("level", "cx", "cy").agg(F.count(F.lit(1)).alias("n")))
    around = _neighbours(_cells(_with_levels(coords, levels), finest))
    enough = (around.join(broadcast_if_small(counts), ["level", "cx", "cy"])
              .groupBy("lat", "lon", "level").agg(F.sum("n").alias("n"))
              .filter(F.col("n") >= k)
              .groupBy("lat", "lon").agg(F.min("level").alias("found")))
    # Two levels above the first block holding k points settles exactly; with
    # fewer than k points in all, the top level's block holds every point.
    top = levels - 1
    chosen = F.least(F.coalesce(F.col("found") + 2, F.lit(top)), F.lit(top))
    return coords.join(enough, ["lat", "lon"], "left").select("lat", "lon",
                                                              chosen.alias("level"))


def _nearest(queries: DataFrame, entries: DataFrame, k: int, finest: float,
             levels: int) -> DataFrame:
    """Up to k nearest labelled entries per query coordinate, with their rank."""
    around = _neighbours(_cells(queries, finest))
    wanted = around.select("level", "cx", "cy").distinct()
    lab = (_cells(_with_levels(entries, levels), finest)
           .join(broadcast_if_small(wanted), ["level", "cx", "cy"], "left_semi")
           .select("level", "cx", "cy", F.col("lat").alias("llat"),
                   F.col("lon").alias("llon"), "id", "label"))
    dlat, dlon = F.col("lat") - F.col("llat"), F.col("lon") - F.col("llon")
    pairs = around.join(lab, ["level", "cx", "cy"]).withColumn(
        "d2", dlat * dlat + dlon * dlon)
    order = Window.partitionBy("lat", "lon").orderBy("d2", "id")
    return (pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("lat", "lon", "rank", "label"))


def _vote(nearest: DataFrame) -> DataFrame:
    """Most frequent label; ties go to the label of the nearer neighbour."""
    per_label = nearest.groupBy("lat", "lon", "label").agg(
        F.count(F.lit(1)).alias("votes"), F.min("rank").alias("best"))
    pick = Window.partitionBy("lat", "lon").orderBy(F.desc("votes"), "best")
    return (per_label.withColumn("_r", F.row_number().over(pick)).filter("_r = 1")
            .select("lat", "lon", F.col("label").alias("department")))


def knn_label(queries: DataFrame, labelled: DataFrame, k: int = 5,
              cell: float | None = None, finest: float = 1e-4) -> DataFrame:
    """(query id, voted label) for each query point.

    ``queries`` has (id, lat, lon); ``labelled`` has (id, lat, lon, label).
    Both must have non-NULL, non-NaN coordinates.  With fewer than k
    labelled points all of them vote; with none the label is NULL.  The
    finest cell edge ``cell`` defaults to one sized from the labelled
    density, never below ``finest`` degrees.
    """
    work_dir(queries.sparkSession)
    order = Window.partitionBy("lat", "lon").orderBy("id")
    entries = (labelled.withColumn("_r", F.row_number().over(order))
               .filter(F.col("_r") <= k).drop("_r")).checkpoint(eager=True)
    coords = queries.select("lat", "lon").distinct().checkpoint(eager=True)
    span = coords.unionByName(entries.select("lat", "lon")).agg(
        F.max("lat") - F.min("lat"), F.max("lon") - F.min("lon")).first()
    cell = cell or _start_cell(entries, k, finest)
    extent = max(abs(span[0] or 0.0), abs(span[1] or 0.0), cell)
    levels = math.ceil(math.log2(extent / cell)) + 1
    chosen = _search_levels(coords, entries, k, cell, levels).checkpoint(eager=True)
    answers = _vote(_nearest(chosen, entries, k, cell, levels))
    return queries.join(answers, ["lat", "lon"], "left").select("id", "department")

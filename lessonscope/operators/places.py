"""Meeting points recorded several times for the same place.

Points are laid on a grid in space whose cells are so small that all points of
a cell are within reach of each other, so a cell is one place from the start
and only neighbouring cells are compared.  Each is first represented by one
point for every small part of it; where that leaves it open whether two cells
are linked, the points of the parts in question decide.  So a crowded town
costs a bounded number of comparisons for each pair of cells.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonscope.operators.components import connected_components
from lessonscope.operators.joins import join_small
from lessonscope.session import work_dir

EARTH_RADIUS = 6_371_000.0
PLACE_METRES = 100.0
# Small parts along each edge of a cell.
PARTS = 10


def great_circle(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance in metres between points given in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = (F.pow(F.sin((b - a) / 2), 2)
            + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2))
    return 2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def _grid(edge: float) -> Column:
    """Cell of a point on a grid in space, so poles and the date line need no care."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct(*[F.floor(v * EARTH_RADIUS / edge).alias(n) for n, v in axes.items()])


def _within(pairs: DataFrame, points: DataFrame, on: list[str], reach: float) -> DataFrame:
    """The points of both sides of each pair that are within ``reach`` metres.

    ``on`` names the keys of a side, ``a_`` or ``b_`` before them in ``pairs``.
    """
    for side in ("a", "b"):
        renamed = points.select(*[F.col(c).alias(f"{side}_{c}") for c in points.columns])
        pairs = pairs.join(renamed, [f"{side}_{c}" for c in on])
    distance = great_circle(*[F.col(c) for c in ("a_lat", "a_lon", "b_lat", "b_lon")])
    return pairs.withColumn("metres", distance).where(F.col("metres") <= reach).drop(
        "a_lat", "a_lon", "b_lat", "b_lon")


def merge_meeting_points(points: DataFrame, metres: float = PLACE_METRES) -> DataFrame:
    """(meeting_point_id, place_id): the smallest point of the same place.

    Points at most ``metres`` apart are linked and links chain.  A point with
    a missing or impossible coordinate is its own place.
    """
    work_dir(points.sparkSession)
    edge = metres / 2
    slack = 2 * 3 ** 0.5 * edge / PARTS
    lat, lon = F.col("mp_latitude"), F.col("mp_longitude")
    valid = lat.between(-90, 90) & lon.between(-180, 180)
    placed = (points.select("meeting_point_id", F.when(valid, lat).alias("lat"),
                            F.when(valid, lon).alias("lon")).withColumn("cell", _grid(edge))
              .withColumn("cell", F.when(F.col("lat").isNotNull(), F.col("cell"))))
    spots = (placed.where("lat IS NOT NULL").groupBy("lat", "lon", "cell")
             .agg(F.min("meeting_point_id").alias("id"))
             .withColumn("part", _grid(edge / PARTS)).checkpoint())
    cells = spots.groupBy("cell").agg(F.min("id").alias("id")).checkpoint()

    # Half of the neighbours, so that each pair of cells turns up once.
    steps = [s for s in product(range(-2, 3), repeat=3) if s > (0, 0, 0)]
    step = F.explode(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip("xyz", s)])
                               for s in steps]))
    beside = F.struct(*[(F.col("a_cell")[n] + F.col("step")[n]).alias(n) for n in "xyz"])
    pairs = (cells.select(F.col("cell").alias("a_cell"), F.col("id").alias("a"), step.alias("step"))
             .withColumn("b_cell", beside).drop("step")
             .join(cells.select(F.col("cell").alias("b_cell"), F.col("id").alias("b")), "b_cell"))

    samples = (spots.groupBy("cell", "part").agg(F.min(F.struct("id", "lat", "lon")).alias("s"))
               .select("cell", "part", "s.lat", "s.lon"))
    nearest = (_within(pairs, samples, ["cell"], metres + slack)
               .groupBy("a", "b", "a_cell", "b_cell").agg(F.min("metres").alias("metres"))
               .checkpoint())
    unsure = nearest.where(F.col("metres") > metres).drop("metres")
    unsure = _within(unsure, samples, ["cell"], metres + slack).drop("metres")
    settled = _within(unsure, spots.drop("id"), ["cell", "part"], metres)
    links = nearest.where(F.col("metres") <= metres).select("a", "b").unionByName(
        settled.select("a", "b").distinct())

    places = connected_components(links).select(F.col("node").alias("id"), "component")
    known = cells.join(places, "id", "left").select(
        "cell", F.coalesce("component", "id").alias("place_id"))
    return join_small(placed, known, "cell", "left").select(
        "meeting_point_id", F.coalesce("place_id", "meeting_point_id").alias("place_id"))

"""Department bounding boxes and labelling points by box.

Boxes overlap, so a point may lie in several; the box that comes first in
the source file (smallest ``priority``) wins.  Containment is strict on all
four sides.

Points are matched to boxes through a grid: each box is listed under every
grid cell it touches and each point under the one cell it falls in, which
turns the range test into an equi-join on the cell followed by the exact
test.  The per-cell box lists are small and, once measured, broadcast, so
the points are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonscope.functions.predicates import strictly_inside
from lessonscope.operators.joins import broadcast_if_small

# Grid cell edge in degrees; a power of two keeps the cell arithmetic exact.
DEFAULT_CELL = 0.5

# Long-form names of the four bound columns.
LONG_BOUND_NAMES = {
    "north_latitude": "Nothernmost_latitude",
    "south_latitude": "Southernmost_latitude",
    "west_longitude": "Furthestwest_longitude",
    "east_longitude": "Furthesteast_longitude",
}


def rename_box_columns(boxes: DataFrame) -> DataFrame:
    """Give the four bound columns their long-form names; others unchanged."""
    return boxes.withColumnsRenamed(LONG_BOUND_NAMES)


def box_bounds(boxes: DataFrame) -> DataFrame:
    """(priority, north, south, east, west, department); file order is priority."""
    return boxes.select(
        F.col("line_no").alias("priority"),
        F.col("north_latitude").alias("north"),
        F.col("south_latitude").alias("south"),
        F.col("east_longitude").alias("east"),
        F.col("west_longitude").alias("west"),
        F.col("department_code").alias("department"))


def point_coordinates(points: DataFrame) -> DataFrame:
    """(meeting_point_id, latitude, longitude), latitude first."""
    return points.select("meeting_point_id", F.col("mp_latitude").alias("latitude"),
                         F.col("mp_longitude").alias("longitude"))


# Values beyond this many degrees share the outermost grid cells.
OUTERMOST = 180.0


def _cell(value, cell: float):
    """Grid cell of a coordinate or bound; the exact test decides within a cell."""
    held = F.greatest(F.least(value, F.lit(OUTERMOST)), F.lit(-OUTERMOST))
    return F.when(value.isNotNull() & ~F.isnan(value), F.floor(held / F.lit(cell)))


def _box_cells(bounds: DataFrame, cell: float) -> DataFrame:
    """One row per (grid cell, box) for every cell the box touches."""
    b = bounds
    nonempty = ((F.col("north") > F.col("south")) & (F.col("east") > F.col("west"))
                & ~F.isnan("north") & ~F.isnan("east"))
    return (b.filter(nonempty)
            .withColumn("cell_lat", F.explode(F.sequence(_cell(F.col("south"), cell),
                                                         _cell(F.col("north"), cell))))
            .withColumn("cell_lon", F.explode(F.sequence(_cell(F.col("west"), cell),
                                                         _cell(F.col("east"), cell)))))


def _with_cells(points: DataFrame, lat: str, lon: str, cell: float) -> DataFrame:
    return (points.withColumn("cell_lat", _cell(F.col(lat), cell))
            .withColumn("cell_lon", _cell(F.col(lon), cell)))


def point_in_box(points: DataFrame, boxes: DataFrame, lat: str = "mp_latitude",
                 lon: str = "mp_longitude", cell: float = DEFAULT_CELL) -> DataFrame:
    """Every (point, box) pair with the point strictly inside the box."""
    cells = broadcast_if_small(_box_cells(box_bounds(boxes), cell))
    located = _with_cells(points, lat, lon, cell)
    inside = strictly_inside(located[lat], located[lon], cells["north"], cells["south"],
                             cells["east"], cells["west"])
    cond = ((located["cell_lat"] == cells["cell_lat"])
            & (located["cell_lon"] == cells["cell_lon"]) & inside)
    return located.join(cells, cond).select(
        "meeting_point_id", F.col("priority").cast("int").alias("line_no"), "department")


def assign_department_by_box(points: DataFrame, boxes: DataFrame,
                             lat: str = "mp_latitude", lon: str = "mp_longitude",
                             cell: float = DEFAULT_CELL) -> DataFrame:
    """Every point with the first containing box's department, else NULL."""
    per_cell = (_box_cells(box_bounds(boxes), cell)
                .groupBy("cell_lat", "cell_lon")
                .agg(F.array_sort(F.collect_list(F.struct(
                    "priority", "department", "north", "south", "east", "west"))).alias("boxes")))
    located = _with_cells(points, lat, lon, cell)
    joined = located.join(broadcast_if_small(per_cell), ["cell_lat", "cell_lon"], "left")
    holding = F.filter("boxes", lambda b: strictly_inside(
        F.col(lat), F.col(lon), b["north"], b["south"], b["east"], b["west"]))
    first = F.get(holding, 0)["department"]
    return joined.select(*points.columns, first.alias("department"))


def boxes_with_points(points: DataFrame, boxes: DataFrame, cell: float = DEFAULT_CELL
                      ) -> DataFrame:
    """Each box with its code when some point lies strictly inside, else ''."""
    hit = point_in_box(points, boxes, cell=cell).select("line_no").distinct()
    hit = hit.withColumn("_hit", F.lit(True))
    return (boxes.select("line_no", "department_code")
            .join(broadcast_if_small(hit), "line_no", "left")
            .select("line_no", F.when(F.col("_hit"), F.col("department_code"))
                    .otherwise(F.lit("")).alias("department")))


def points_outside_boxes(points: DataFrame, boxes: DataFrame, cell: float = DEFAULT_CELL
                         ) -> DataFrame:
    """Points no box strictly contains, including those with missing coordinates."""
    labelled = assign_department_by_box(points, boxes, cell=cell)
    return labelled.filter(F.col("department").isNull()).select(
        "meeting_point_id", "mp_latitude", "mp_longitude")


def cast_coordinates(points: DataFrame) -> DataFrame:
    """Coordinates held as text turned into doubles ('NaN' reads as NaN)."""
    return points.select("meeting_point_id",
                         F.col("mp_latitude").cast("double").alias("mp_latitude"),
                         F.col("mp_longitude").cast("double").alias("mp_longitude"))

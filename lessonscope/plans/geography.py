"""Meeting points against department boxes and the stored lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonscope.functions.predicates import strictly_inside
from lessonscope.operators import boxes as box_ops
from lessonscope.operators.geocoding import build_department_lookup
from lessonscope.operators.hulls import outlines
from lessonscope.operators.joins import join_small
from lessonscope.plans.outputs import run_folder
from lessonscope.sources.csv import write_csv
from lessonscope.sources.dataset import Dataset


def point_in_box(spark: SparkSession, root: str) -> DataFrame:
    """Every (meeting point, box) pair with the point strictly inside."""
    ds = Dataset(spark, root)
    return box_ops.point_in_box(ds.meeting_points, ds.department_boxes)


def boxes_with_points(spark: SparkSession, root: str) -> DataFrame:
    """Each box's code when a meeting point lies inside it, else ''."""
    ds = Dataset(spark, root)
    return box_ops.boxes_with_points(ds.meeting_points, ds.department_boxes)


def assign_department_by_box(spark: SparkSession, root: str,
                             out_dir: str | None = None) -> DataFrame:
    """Every meeting point with its first containing box's department.

    The labelled points are also written as headed CSV.
    """
    ds = Dataset(spark, root)
    labelled = box_ops.assign_department_by_box(ds.meeting_points, ds.department_boxes)
    write_csv(labelled, f"{run_folder(labelled, out_dir)}/department_meetings", keep_null=True)
    return labelled


def points_outside_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Meeting points in no box, including those with missing coordinates."""
    ds = Dataset(spark, root)
    return box_ops.points_outside_boxes(ds.meeting_points, ds.department_boxes)


def box_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Department boxes as (priority, north, south, east, west, department)."""
    return box_ops.box_bounds(Dataset(spark, root).department_boxes)


def rename_box_columns(spark: SparkSession, root: str) -> DataFrame:
    """Department boxes with long-form bound column names."""
    return box_ops.rename_box_columns(Dataset(spark, root).department_boxes)


def point_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Meeting points as (id, latitude, longitude), values as stored."""
    return box_ops.point_coordinates(Dataset(spark, root).meeting_points)


def box_lookup_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Points whose box department differs from a stored lookup label."""
    ds = Dataset(spark, root)
    by_box = box_ops.assign_department_by_box(ds.meeting_points, ds.department_boxes).select(
        "meeting_point_id", F.col("department").alias("box_department"))
    lookup = ds.point_departments.select(
        "meeting_point_id", F.col("departement").alias("lookup_department")).distinct()
    joined = join_small(lookup, by_box, "meeting_point_id")
    return joined.filter(~F.col("box_department").eqNullSafe(F.col("lookup_department"))).select(
        "meeting_point_id", "box_department", "lookup_department")


def geocode_box_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Points whose geocoded department differs from their first containing box.

    Only points the geocoder resolved count; a point in no box is listed
    with a NULL box department.  Corsica shows up systematically, as the
    postcode gives ``20`` where the boxes say ``2A`` or ``2B``.
    """
    ds = Dataset(spark, root)
    geocoded = build_department_lookup(ds.meeting_points, ds.geocoder_replies).filter(
        F.col("department") != "").select(
        "meeting_point_id", F.col("department").alias("geocoded_department"))
    by_box = box_ops.assign_department_by_box(ds.meeting_points, ds.department_boxes).select(
        "meeting_point_id", F.col("department").alias("box_department"))
    joined = join_small(geocoded, by_box, "meeting_point_id")
    return joined.filter(~F.col("box_department").eqNullSafe(F.col("geocoded_department"))).select(
        "meeting_point_id", "box_department", "geocoded_department")


def department_hulls(spark: SparkSession, root: str) -> DataFrame:
    """The corners of each department's outline around its geocoded meeting points.

    A point counts if the geocoder's latest reply names a department whose box strictly
    contains it; others are taken as mislabelled.
    """
    ds = Dataset(spark, root)
    labelled = build_department_lookup(ds.meeting_points, ds.geocoder_replies)
    boxes = box_ops.box_bounds(ds.department_boxes)
    inside = strictly_inside("mp_latitude", "mp_longitude", "north", "south", "east", "west")
    points = join_small(labelled, boxes, "department").where(inside).select(
        "department", F.col("mp_longitude").alias("longitude"), F.col("mp_latitude").alias("latitude"))
    return outlines(points, "department", "longitude", "latitude").select(
        "department", "vertex_no", "latitude", "longitude")

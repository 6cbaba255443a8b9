"""Filling failed geocoded departments from nearby labelled meeting points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonscope.operators.geocoding import build_department_lookup
from lessonscope.operators.nearest import knn_label
from lessonscope.sources.dataset import Dataset

NEIGHBOURS = 5


def department_knn_fill(spark: SparkSession, root: str) -> DataFrame:
    """Points whose geocoding failed, labelled by their five nearest labelled points."""
    ds = Dataset(spark, root)
    lookup = build_department_lookup(ds.meeting_points, ds.geocoder_replies)
    usable = (F.col("mp_latitude").isNotNull() & F.col("mp_longitude").isNotNull()
              & ~F.isnan("mp_latitude") & ~F.isnan("mp_longitude"))
    points = lookup.filter(usable).select(
        F.col("meeting_point_id").alias("id"), F.col("mp_latitude").alias("lat"),
        F.col("mp_longitude").alias("lon"), F.col("department").alias("label"))
    queries = points.filter(F.col("label") == "").drop("label")
    labelled = points.filter(F.col("label") != "")
    return knn_label(queries, labelled, k=NEIGHBOURS).select(
        F.col("id").alias("meeting_point_id"), "department")

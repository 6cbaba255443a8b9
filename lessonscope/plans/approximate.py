"""Approximate reports over all booked lessons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessonscope.operators.approximate import distinct_per_label, heavy_hitters
from lessonscope.operators.bookings import booked_lessons_distinct, weighted_booked_lessons
from lessonscope.sources.dataset import Dataset


def approx_top_instructors(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Instructors holding at least ``share`` of all booked rows."""
    ds = Dataset(spark, root)
    booked = weighted_booked_lessons(ds.lessons, ds.bookings, columns=("instructor_id",))
    return heavy_hitters(booked, "instructor_id", share, "number_lessons", weight="weight")


def approx_distinct_lessons_per_department(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct booked lessons per stored lookup department."""
    ds = Dataset(spark, root)
    lessons = booked_lessons_distinct(ds.lessons, ds.bookings).select(
        "meeting_point_id", "lesson_id")
    result = distinct_per_label(lessons, "meeting_point_id", "lesson_id",
                                ds.point_departments, "departement")
    return result.withColumnRenamed("departement", "department").withColumnRenamed(
        "distinct_estimate", "distinct_lessons")

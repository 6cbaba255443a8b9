"""Jobs over single tables and simple joins: scans, filters, sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonscope.operators import bookings as bk
from lessonscope.operators.columns import select_any_case
from lessonscope.operators.joins import join_small
from lessonscope.operators.requests import partnership_types
from lessonscope.plans.outputs import run_folder, stored_path
from lessonscope.plans.parameters import (DEFAULT_END, DEFAULT_START, DEFAULT_TYPES,
                                          QUARTER_END, QUARTER_START)
from lessonscope.sources import csv, store
from lessonscope.sources.dataset import TABLE_SCHEMAS, Dataset
from lessonscope.sources.dataset import list_tables as dataset_tables


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """The lessons table in full, as stored."""
    return Dataset(spark, root).lessons


def list_tables(spark: SparkSession, root: str) -> DataFrame:
    """Names of this dataset's tables present under the root."""
    return dataset_tables(spark, root)


def live_lessons(spark: SparkSession, root: str) -> DataFrame:
    """Lessons that were created and not soft-deleted."""
    return bk.live_lessons(Dataset(spark, root).lessons)


def live_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Bookings that were created and not cancelled."""
    return bk.live_bookings(Dataset(spark, root).bookings)


def time_range_filter(spark: SparkSession, root: str) -> DataFrame:
    """Lessons starting in the closed third quarter of 2020 (end at midnight)."""
    return bk.lessons_starting_between(Dataset(spark, root).lessons, QUARTER_START[:10],
                                       QUARTER_END[:10])


def partnership_filter(spark: SparkSession, root: str,
                       types: Sequence[str] = tuple(DEFAULT_TYPES)) -> DataFrame:
    """Instructors whose type is exactly one of ``types``; NULL never matches."""
    return Dataset(spark, root).instructors.filter(F.col("partnership_type").isin(list(types)))


def booked_lessons(spark: SparkSession, root: str) -> DataFrame:
    """Every (live lesson row, live booking row) pair, as the reports count them."""
    ds = Dataset(spark, root)
    return bk.booked_lessons(ds.lessons, ds.bookings)


def booked_lessons_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Live lesson rows with at least one live booking, once per lesson row."""
    ds = Dataset(spark, root)
    return bk.booked_lessons_distinct(ds.lessons, ds.bookings)


def join_instructors(spark: SparkSession, root: str,
                     types: Sequence[str] = tuple(DEFAULT_TYPES)) -> DataFrame:
    """Lessons with their instructor's type, for instructors of the given types."""
    ds = Dataset(spark, root)
    wanted = ds.instructors.filter(F.col("partnership_type").isin(list(types)))
    return join_small(ds.lessons.select("lesson_id", "instructor_id"), wanted,
                      "instructor_id").select("lesson_id", "instructor_id", "partnership_type")


def join_meeting_points(spark: SparkSession, root: str) -> DataFrame:
    """Lessons with their meeting point's coordinates; unknown points drop."""
    ds = Dataset(spark, root)
    return join_small(ds.lessons.select("lesson_id", "meeting_point_id"), ds.meeting_points,
                      "meeting_point_id").select("lesson_id", "meeting_point_id",
                                                 "mp_latitude", "mp_longitude")


def join_department_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Lessons with every stored department label of their meeting point."""
    ds = Dataset(spark, root)
    lookup = ds.point_departments.select("meeting_point_id", "departement")
    return join_small(ds.lessons.select("lesson_id", "meeting_point_id"), lookup,
                      "meeting_point_id").select("lesson_id", "meeting_point_id", "departement")


def project_columns(spark: SparkSession, root: str,
                    names: Sequence[str] = ("Lesson_id", "Instructor_id", "Meeting_point_id")
                    ) -> DataFrame:
    """Select columns named in any letter case, under lower-case names."""
    return select_any_case(Dataset(spark, root).lessons, names)


def distinct_partnership_types(spark: SparkSession, root: str) -> DataFrame:
    """Partnership types in use exactly as stored, NULL included."""
    return partnership_types(Dataset(spark, root).instructors)


def partnership_type_cache(spark: SparkSession, root: str, refresh: bool = False,
                           path: str | None = None) -> DataFrame:
    """Types in use, stored on first use and reused until ``refresh``."""
    path = path or stored_path(spark, root, "partnership_types")
    return store.cached(spark, path,
                        lambda: partnership_types(Dataset(spark, root).instructors), refresh)


# The department report's question, with its three named parameters.
BOOKED_COORDINATES_SQL = """
SELECT m.mp_latitude, m.mp_longitude, l.lesson_id
FROM {lessons} AS l
JOIN {bookings} AS b ON b.lesson_id = l.lesson_id
JOIN {instructors} AS i ON i.instructor_id = l.instructor_id
JOIN {meeting_points} AS m ON m.meeting_point_id = l.meeting_point_id
WHERE l.lesson_created_at IS NOT NULL AND l.lesson_deleted_at IS NULL
  AND b.booking_created_at IS NOT NULL AND b.booking_deleted_at IS NULL
  AND l.lesson_start_at BETWEEN CAST(:start_date AS TIMESTAMP_NTZ)
                            AND CAST(:end_date AS TIMESTAMP_NTZ)
  AND array_contains(:partners, i.partnership_type)
"""


def sql_with_params(spark: SparkSession, root: str, partners: Sequence[str] = tuple(DEFAULT_TYPES),
                    start_date: str = DEFAULT_START, end_date: str = DEFAULT_END) -> DataFrame:
    """Coordinates per booked lesson, by SQL with bound parameters."""
    ds = Dataset(spark, root)
    views = {n: ds.table(n) for n in ("lessons", "bookings", "instructors", "meeting_points")}
    return spark.sql(BOOKED_COORDINATES_SQL,
                     args={"start_date": start_date, "end_date": end_date,
                           "partners": list(partners)},
                     **views)


def write_csv(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Replace a folder with the instructors table as CSV; return what reads back."""
    folder = folder or stored_path(spark, root, "exports/instructors")
    csv.write_csv(Dataset(spark, root).instructors, folder, keep_null=True)
    return csv.read_csv_typed(spark, folder, TABLE_SCHEMAS["instructors"], keep_null=True)


def export_dataset(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every table of the dataset as headed CSV; returns the manifest."""
    out_dir = out_dir or run_folder(spark, stored_path(spark, root, "exports"))
    return csv.export_dataset(spark, root, out_dir)


def dropped_lessons_audit(spark: SparkSession, root: str) -> DataFrame:
    """Booked live lessons that reports drop for a missing instructor or point."""
    ds = Dataset(spark, root)
    booked = bk.booked_lessons_distinct(ds.lessons, ds.bookings).select(
        "lesson_id", "instructor_id", "meeting_point_id").distinct()
    known_instructors = ds.instructors.select("instructor_id").distinct().withColumn(
        "_has_instructor", F.lit(True))
    known_points = ds.meeting_points.select("meeting_point_id").withColumn(
        "_has_point", F.lit(True))
    flagged = (join_small(booked, known_instructors, "instructor_id", "left")
               .transform(lambda d: join_small(d, known_points, "meeting_point_id", "left")))
    result = flagged.select(
        "lesson_id",
        F.col("_has_instructor").isNull().alias("instructor_missing"),
        F.col("_has_point").isNull().alias("point_missing"))
    return result.filter("instructor_missing OR point_missing")

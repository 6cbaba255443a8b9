"""Booked-lesson counts per department, by any labelling of meeting points.

The reports count combinations of a live lesson row, a live booking of it,
an instructors row of its instructor with a wanted partnership type, and a
labelled row of its meeting point; repeated rows multiply.  Rather than
materialise those combinations, each table is reduced to a multiplicity
(``weight``) and the weights are multiplied through the joins and summed:

1. live bookings are counted per lesson and joined to live lessons;
2. instructors rows with a wanted type are counted per instructor, and
   point labels per (point, label); each of these sides is stored and
   measured once;
3. a side that fits is broadcast and joined where the lesson rows lie;
4. a side that does not fit meets lesson weights first summed per join key
   (and the keys still needed), so a hot instructor or meeting point costs
   one row per task after the map-side combine before the shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonscope.operators.bookings import (booking_counts, lessons_starting_between,
                                            live_lessons)
from lessonscope.operators.joins import measured


def lesson_weights(lessons: DataFrame, bookings: DataFrame, start=None, end=None,
                   keys: dict[str, Column] | None = None) -> DataFrame:
    """(instructor_id, meeting_point_id, *keys, weight) per booked live lesson row."""
    lesson = live_lessons(lessons)
    if start is not None:
        lesson = lessons_starting_between(lesson, start, end)
    keys = keys or {}
    lesson = lesson.select("lesson_id", "instructor_id", "meeting_point_id",
                           *[c.alias(n) for n, c in keys.items()])
    paired = lesson.join(booking_counts(bookings), "lesson_id")
    return paired.select("instructor_id", "meeting_point_id", *keys,
                         F.col("bookings").alias("weight"))


def _join_counted(weights: DataFrame, counted: DataFrame, key: str, keep: Sequence[str]
                  ) -> DataFrame:
    """Multiply ``weights`` by the ``_copies`` of ``counted`` rows with equal ``key``.

    ``keep`` lists the weight columns still needed afterwards.
    """
    stored, fits = measured(counted)
    if fits:
        side = F.broadcast(stored)
        rows = weights.select(key, *[c for c in keep if c != key], "weight")
    else:
        side = stored
        rows = (weights.groupBy(key, *[c for c in keep if c != key])
                .agg(F.sum("weight").alias("weight")))
    joined = rows.join(side, key)
    return joined.withColumn("weight", F.col("weight") * F.col("_copies")).drop("_copies")


def with_instructor_types(weights: DataFrame, instructors: DataFrame,
                          types: Sequence[str] | None, keep_type: bool = False,
                          keep_null: bool = False) -> DataFrame:
    """Multiply by the instructors rows whose type is exactly one of ``types``.

    ``types=None`` keeps every type, NULL only with ``keep_null``.  Lessons of
    unknown or other-typed instructors drop.
    """
    rows = instructors if keep_null else instructors.filter(F.col("partnership_type").isNotNull())
    if types is not None:
        rows = rows.filter(F.col("partnership_type").isin(list(types)))
    keys = ["instructor_id", "partnership_type"] if keep_type else ["instructor_id"]
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    keep = [c for c in weights.columns if c != "weight"]
    return _join_counted(weights, counted, "instructor_id", keep)


def with_point_labels(weights: DataFrame, labels: DataFrame, label_col: str,
                      keys: Sequence[str] = ()) -> DataFrame:
    """Multiply by each point's label rows; ``department`` becomes the label.

    ``labels`` has ``meeting_point_id`` and ``label_col``; a point listed
    twice counts twice, and lessons at unlisted points drop.  Only ``keys``
    of the weight columns are kept.
    """
    counted = (labels.groupBy("meeting_point_id", label_col)
               .agg(F.count(F.lit(1)).alias("_copies")))
    joined = _join_counted(weights, counted, "meeting_point_id", list(keys))
    return joined.withColumnRenamed(label_col, "department")


def counts_by(weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys..., number_lessons): summed weights per key."""
    return (weights.groupBy(*keys)
            .agg(F.sum("weight").cast("bigint").alias("number_lessons")))


def department_report(lessons: DataFrame, bookings: DataFrame, instructors: DataFrame,
                      labels: DataFrame, label_col: str, types: Sequence[str] | None,
                      start=None, end=None) -> DataFrame:
    """(department, number_lessons) for the given types and closed range."""
    weights = lesson_weights(lessons, bookings, start, end)
    if instructors is not None:
        weights = with_instructor_types(weights, instructors, types)
    return counts_by(with_point_labels(weights, labels, label_col), ["department"])


def report_totals(report: DataFrame) -> DataFrame:
    """Total matched lessons (0 when none) and the number of department groups."""
    return report.agg(F.coalesce(F.sum("number_lessons"), F.lit(0)).cast("bigint")
                      .alias("total_lessons"),
                      F.count(F.lit(1)).cast("bigint").alias("department_groups"))

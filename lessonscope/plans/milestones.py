"""Instructor milestones: who taught most in a period, and when each one
reached a given booked lesson.

Booked rows are pairs of a live lesson starting in the period and a live
booking of it; repeats count.  Instructors are ranked by booked rows, ties
to the smaller id, the NULL instructor last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonscope.operators.bookings import booked_lessons, lessons_starting_between
from lessonscope.operators.ranking import (count_per, nth_per_group, number_within_groups,
                                           top_k)
from lessonscope.plans.outputs import publish
from lessonscope.plans.parameters import (MILESTONE_LESSON, QUARTER_END, QUARTER_START,
                                          TOP_INSTRUCTORS)
from lessonscope.sources.dataset import Dataset


def booked_in_period(lessons: DataFrame, bookings: DataFrame, start, end) -> DataFrame:
    """Booked rows (lesson_id, instructor_id, lesson_start_at) in a closed range."""
    in_range = lessons_starting_between(lessons, start, end)
    return booked_lessons(in_range, bookings).select("lesson_id", "instructor_id",
                                                     "lesson_start_at")


def top_instructor_rows(booked: DataFrame, k: int) -> DataFrame:
    """Booked rows of the ``k`` instructors with most of them (NULL id excluded)."""
    top = top_k(count_per(booked, "instructor_id"), "instructor_id", k=k)
    top = top.filter(F.col("instructor_id").isNotNull()).select("instructor_id")
    # At most k rows, so the broadcast is bounded by construction.
    return booked.join(F.broadcast(top), "instructor_id", "left_semi")


def nth_lesson_times(booked: DataFrame, n: int) -> DataFrame:
    """(instructor_id, lesson_start_at) of each instructor's n-th booked row."""
    nth = nth_per_group(booked, "instructor_id", ["lesson_start_at", "lesson_id"], n)
    return nth.select("instructor_id", "lesson_start_at")


def milestone(lessons: DataFrame, bookings: DataFrame, start=QUARTER_START,
              end=QUARTER_END, k: int = TOP_INSTRUCTORS, n: int = MILESTONE_LESSON) -> DataFrame:
    """Start of the n-th booked lesson of each of the top-k instructors.

    A top instructor with fewer than n booked rows gives no row and is not
    replaced.
    """
    booked = booked_in_period(lessons, bookings, start, end)
    return nth_lesson_times(top_instructor_rows(booked, k), n)


def _booked(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return booked_in_period(ds.lessons, ds.bookings, QUARTER_START, QUARTER_END)


def lessons_per_instructor(spark: SparkSession, root: str) -> DataFrame:
    """Booked rows per instructor in the third quarter of 2020."""
    return count_per(_booked(spark, root), "instructor_id")


def top_instructors(spark: SparkSession, root: str) -> DataFrame:
    """The five instructors with most booked rows in the third quarter of 2020."""
    return top_k(count_per(_booked(spark, root), "instructor_id"), "instructor_id",
                 k=TOP_INSTRUCTORS)


def top_instructor_lessons(spark: SparkSession, root: str) -> DataFrame:
    """Every booked row of the five busiest instructors of the quarter."""
    return top_instructor_rows(_booked(spark, root), TOP_INSTRUCTORS).select(
        "lesson_id", "instructor_id", "lesson_start_at")


def rank_lessons(spark: SparkSession, root: str) -> DataFrame:
    """The busiest instructors' booked rows numbered by start time, then lesson id."""
    rows = top_instructor_rows(_booked(spark, root), TOP_INSTRUCTORS)
    numbered = number_within_groups(rows, "instructor_id", ["lesson_start_at", "lesson_id"],
                                    "course_rank")
    return numbered.select("instructor_id", "course_rank", "lesson_id", "lesson_start_at")


def nth_lesson(spark: SparkSession, root: str) -> DataFrame:
    """For every instructor, the start of the 50th booked row of the quarter."""
    return nth_lesson_times(_booked(spark, root), MILESTONE_LESSON)


def milestone_report(spark: SparkSession, root: str, out_dir: str | None = None,
                     start: str = QUARTER_START, end: str = QUARTER_END,
                     k: int = TOP_INSTRUCTORS, n: int = MILESTONE_LESSON) -> DataFrame:
    """The milestone report, also published as ``result_1.csv``.

    By default: the five busiest instructors of the third quarter of 2020
    and the start of each one's 50th booked lesson.
    """
    ds = Dataset(spark, root)
    result = milestone(ds.lessons, ds.bookings, start, end, k, n)
    return publish(result, "result_1.csv", out_dir)

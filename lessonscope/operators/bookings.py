"""Live lessons and bookings, and the lesson-booking pairs the reports count.

Records are soft-deleted: a row is live when its created time is set and
its deleted time is not.  Reports count every pair of a live lesson row and
a live booking row with the same ``lesson_id``; nothing de-duplicates, so a
lesson with two live bookings counts twice and a repeated row counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonscope.functions.predicates import in_closed_range, is_live

LESSON_COLUMNS = ["lesson_id", "instructor_id", "meeting_point_id", "lesson_start_at"]


def live_lessons(lessons: DataFrame) -> DataFrame:
    """Lesson rows created and not soft-deleted."""
    return lessons.filter(is_live("lesson_created_at", "lesson_deleted_at"))


def live_bookings(bookings: DataFrame) -> DataFrame:
    """Booking rows created and not cancelled."""
    return bookings.filter(is_live("booking_created_at", "booking_deleted_at"))


def lessons_starting_between(lessons: DataFrame, start, end) -> DataFrame:
    """Lessons with ``start <= lesson_start_at <= end``; a bare date is midnight."""
    return lessons.filter(in_closed_range("lesson_start_at", start, end))


def booked_lessons(lessons: DataFrame, bookings: DataFrame) -> DataFrame:
    """One row per (live lesson row, live booking row) pair with equal lesson_id."""
    lesson = live_lessons(lessons).select(*LESSON_COLUMNS)
    booking = live_bookings(bookings).select("lesson_id", "booking_id")
    return lesson.join(booking, "lesson_id").select(*LESSON_COLUMNS, "booking_id")


def booked_lessons_distinct(lessons: DataFrame, bookings: DataFrame) -> DataFrame:
    """Live lesson rows having at least one live booking, once per lesson row."""
    booking = live_bookings(bookings).select("lesson_id")
    return live_lessons(lessons).select(*LESSON_COLUMNS).join(booking, "lesson_id", "left_semi")


def booked_once(lessons: DataFrame, bookings: DataFrame) -> DataFrame:
    """One row for each live lesson with a live booking, however often it is stored."""
    rest = LESSON_COLUMNS[1:]
    return (booked_lessons_distinct(lessons, bookings).groupBy("lesson_id")
            .agg(F.min(F.struct(*rest)).alias("_row")).select("lesson_id", *(f"_row.{c}" for c in rest)))


def booking_counts(bookings: DataFrame) -> DataFrame:
    """Number of live booking rows per lesson_id.

    Aggregating bookings before the join keeps one row per lesson on the
    bookings side; the join output stays partitioned by lesson_id.
    """
    return (live_bookings(bookings).groupBy("lesson_id")
            .agg(F.count(F.lit(1)).alias("bookings")))


def weighted_booked_lessons(lessons: DataFrame, bookings: DataFrame,
                            columns=("instructor_id", "meeting_point_id", "lesson_start_at")
                            ) -> DataFrame:
    """Live lesson rows that are booked, with ``weight`` = their live bookings.

    Summing ``weight`` over any grouping gives the same totals as counting
    the rows of :func:`booked_lessons`, without materialising each pair.
    """
    lesson = live_lessons(lessons).select("lesson_id", *columns)
    return (lesson.join(booking_counts(bookings), "lesson_id")
            .select("lesson_id", *columns, F.col("bookings").alias("weight")))

"""Jobs on when learners book and take lessons in each department."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonscope.functions.times import hours_between
from lessonscope.operators.bookings import booked_once, live_bookings, live_lessons
from lessonscope.operators.joins import join_small
from lessonscope.operators.levels import level_starts
from lessonscope.plans.departments import box_labels
from lessonscope.sources.dataset import Dataset

# Sketches with this accuracy place a quantile within 1 / 5000 of the rows.
QUANTILE_ACCURACY = 5000
# What a shift of level must explain, in variances times the logarithm of the length.
SHIFT_PENALTY = 3
LEVELS = "department string, first_week date, last_week date, weekly_lessons double"


def booking_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per box department, how many hours before the lesson half and nine tenths of the bookings were made.

    Every live booking of a live lesson made before its start counts once.  Tasks send
    a quantile sketch for each department, not the lead times.
    """
    ds = Dataset(spark, root)
    lessons = (live_lessons(ds.lessons).groupBy("lesson_id")
               .agg(F.min(F.struct("meeting_point_id", "lesson_start_at")).alias("lesson")))
    # Shuffled by lesson once, for removing copies as well as for the join.
    bookings = (live_bookings(ds.bookings).select("booking_id", "lesson_id", "booking_created_at")
                .repartition("lesson_id").groupBy("lesson_id", "booking_id")
                .agg(F.min("booking_created_at").alias("booked_at")))
    leads = (lessons.join(bookings, "lesson_id").select("lesson.*", "booked_at")
             .where("booked_at <= lesson_start_at")
             .select("meeting_point_id", hours_between("booked_at", "lesson_start_at").alias("hours")))
    return (join_small(leads, box_labels(ds), "meeting_point_id", "left").groupBy("department")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.percentile_approx("hours", [0.5, 0.9], QUANTILE_ACCURACY).alias("at"))
            .select("department", "bookings", F.col("at")[0].alias("median_hours"), F.col("at")[1].alias("p90_hours")))


def _levels(weeks: pd.DataFrame) -> pd.DataFrame:
    """The levels of one department's weekly counts, weeks without lessons being 0."""
    days = weeks["week"].to_numpy("datetime64[D]")
    series = np.zeros((days.max() - days.min()).astype(int) // 7 + 1)
    np.add.at(series, (days - days.min()).astype(int) // 7, weeks["lessons"].to_numpy())
    starts = np.array(level_starts(series, SHIFT_PENALTY))
    ends = np.append(starts[1:], len(series))
    return pd.DataFrame({
        "department": weeks["department"].iloc[0],
        "first_week": (days.min() + 7 * starts).astype(object),
        "last_week": (days.min() + 7 * (ends - 1)).astype(object),
        "weekly_lessons": [series[a:b].mean() for a, b in zip(starts, ends)]})


def demand_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Each box department's weekly booked lessons as runs of weeks with a steady level.

    Lessons are counted per department and week first, so that a department's series has at
    most as many rows as the calendar has weeks.
    """
    ds = Dataset(spark, root)
    booked = booked_once(ds.lessons, ds.bookings).where("lesson_start_at IS NOT NULL")
    weekly = (booked.groupBy("meeting_point_id", F.trunc(F.to_date("lesson_start_at"), "week").alias("week"))
              .agg(F.count(F.lit(1)).alias("lessons")))
    return (join_small(weekly, box_labels(ds), "meeting_point_id", "left")
            .groupBy("department", "week").agg(F.sum("lessons").alias("lessons"))
            .groupBy("department").applyInPandas(_levels, LEVELS))

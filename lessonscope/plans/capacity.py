"""Jobs for planning capacity: demand, supply and instructors over the months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonscope.functions.predicates import timestamp_literal
from lessonscope.operators.bookings import (booked_lessons_distinct, live_bookings,
                                            live_lessons)
from lessonscope.operators.departments import (counts_by, lesson_weights, with_instructor_types,
                                               with_point_labels)
from lessonscope.operators.joins import join_small
from lessonscope.plans.departments import box_labels
from lessonscope.session import work_dir
from lessonscope.sources.dataset import Dataset

# First month to forecast, how many, and the months before it that a
# department's share of all lessons is taken from.
FORECAST_START = dt.date(2021, 7, 1)
FORECAST_MONTHS = 6
SHARE_MONTHS = 24


def month_of(start: str = "lesson_start_at") -> Column:
    """First day of the calendar month."""
    return F.trunc(F.to_date(start), "month")


def lessons_per_department_by_type_and_month(spark: SparkSession, root: str) -> DataFrame:
    """Booked lessons per box department, instructor's type and month of the start."""
    ds = Dataset(spark, root)
    weights = lesson_weights(ds.lessons, ds.bookings, keys={"month": month_of()})
    weights = with_instructor_types(weights, ds.instructors, None, keep_type=True, keep_null=True)
    labelled = with_point_labels(weights, box_labels(ds), "department",
                                 ["partnership_type", "month"])
    return counts_by(labelled, ["department", "partnership_type", "month"])


def lesson_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    """Offered and booked lessons per box department and month, and their ratio.

    Each lesson counts once, however often it is stored or booked.  Lessons
    are summed per meeting point and month before they meet the labels.
    """
    ds = Dataset(spark, root)
    offered = (live_lessons(ds.lessons).groupBy("lesson_id")
               .agg(F.min(F.struct("meeting_point_id", month_of().alias("month"))).alias("at")))
    booked = live_bookings(ds.bookings).select("lesson_id").distinct().withColumn("hit", F.lit(1))
    per_point = (offered.join(booked, "lesson_id", "left")
                 .groupBy("at.meeting_point_id", "at.month")
                 .agg(F.count(F.lit(1)).alias("offered"), F.count("hit").alias("booked")))
    return (join_small(per_point, box_labels(ds), "meeting_point_id", "left")
            .groupBy("department", "month")
            .agg(F.sum("offered").alias("offered"), F.sum("booked").alias("booked"))
            .withColumn("fill_rate", F.col("booked") / F.col("offered")))


def instructor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per first month and later month, the instructors who still give booked lessons."""
    ds = Dataset(spark, root)
    active = (booked_lessons_distinct(ds.lessons, ds.bookings)
              .where("instructor_id IS NOT NULL AND lesson_start_at IS NOT NULL")
              .select("instructor_id", month_of().alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("instructor_id"))
    counts = (active.withColumn("cohort_month", first).groupBy("cohort_month", "month")
              .agg(F.count(F.lit(1)).alias("active_instructors")))
    size = F.first("active_instructors").over(Window.partitionBy("cohort_month").orderBy("month"))
    return counts.select("cohort_month", "month", size.alias("cohort_size"), "active_instructors")


def forecast_department_demand(spark: SparkSession, root: str) -> DataFrame:
    """Forecast and actual booked lessons per box department and month.

    The forecast splits all departments' expected lessons by each one's share
    of the last two years, which is steadier than its own count of a single
    month.  Expected is the mean of the same month in earlier years, scaled by
    how the latest half-year compares with the same months before.  Only
    lessons starting before the first forecast month are learned from.
    """
    ds = Dataset(spark, root)
    work_dir(spark)
    weights = lesson_weights(ds.lessons, ds.bookings, keys={"month": month_of()})
    labelled = with_point_labels(weights, box_labels(ds), "department", ["month"])
    counts = counts_by(labelled, ["department", "month"]).where("month IS NOT NULL").checkpoint()

    start = F.lit(FORECAST_START)
    history = counts.where(F.col("month") < start).withColumn("ago", F.months_between(start, "month"))
    number = F.col("number_lessons")
    shared = F.coalesce(F.sum(F.when(F.col("ago") <= SHARE_MONTHS, number)), F.lit(0))
    latest = F.col("ago") <= 6
    season = F.month("month").isin([(FORECAST_START.month - 1 - back) % 12 or 12 for back in range(6)])

    def monthly(rows: Column) -> Column:
        return F.sum(F.when(rows, number)) / F.count_distinct(F.when(rows, F.col("month")))

    level = history.agg(shared.alias("lessons"), F.coalesce(monthly(latest), F.lit(0.0)).alias("latest"),
                        monthly(~latest & season).alias("before")).first()
    growth = level.latest / level.before if level.before else 1.0
    # At most one row per calendar month.
    usual = history.groupBy(F.month("month").alias("of_year")).agg(monthly(F.lit(True)).alias("usual"))
    months = F.sequence(start, F.add_months(start, FORECAST_MONTHS - 1), F.expr("INTERVAL 1 MONTH"))
    rows = (history.groupBy("department").agg((shared / max(level.lessons, 1)).alias("share"))
            .withColumn("month", F.explode(months)).withColumn("of_year", F.month("month"))
            .join(F.broadcast(usual), "of_year", "left")
            .withColumn("forecast", F.col("share") * F.coalesce(F.col("usual") * growth, F.lit(level.latest))))
    actual = counts.withColumnsRenamed({"department": "_department", "month": "_month"})
    return (rows.join(actual, F.col("department").eqNullSafe(F.col("_department"))
                      & (F.col("month") == F.col("_month")), "left")
            .select("department", "month", "forecast",
                    F.coalesce("number_lessons", F.lit(0)).cast("bigint").alias("number_lessons")))

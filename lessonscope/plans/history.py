"""Jobs that look at lessons as they stood at an earlier moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonscope.functions.predicates import timestamp_literal
from lessonscope.functions.replies import department_from_reply
from lessonscope.operators.geocoding import COORDS, usable_coordinates
from lessonscope.operators.joins import join_small
from lessonscope.operators.timelines import last_known, running_totals, spread
from lessonscope.plans.departments import box_labels
from lessonscope.session import work_dir
from lessonscope.sources.dataset import Dataset

# Later than any time in the tables.
NEVER = "9999-12-31 00:00:00"


def department_known_at_creation(spark: SparkSession, root: str) -> DataFrame:
    """The department that the geocoder had last given for each lesson's point at its creation.

    Every created lesson counts once, deleted ones too.  Lessons and the replies that
    name a department are put on one timeline for each pair of coordinates, where a
    reply counts from the moment it was fetched.  Both columns are NULL where
    nothing was known yet.
    """
    ds = Dataset(spark, root)
    created = ds.lessons.where("lesson_created_at IS NOT NULL").select(
        "lesson_id", "meeting_point_id", F.col("lesson_created_at").alias("at"))
    lessons = join_small(created, ds.meeting_points, "meeting_point_id", "left")
    # Lessons without coordinates are spread over keys that no reply has.
    located = usable_coordinates()
    lessons = lessons.select(
        F.when(located, F.col("mp_latitude")).alias("mp_latitude"),
        F.when(located, F.col("mp_longitude")).otherwise(F.col("lesson_id").cast("double")).alias("mp_longitude"),
        "at", F.lit(1).alias("kind"), F.col("lesson_id").alias("id"))
    department = department_from_reply("status", "body")
    replies = (ds.geocoder_replies.withColumn("department", department).where("department <> ''")
               .select(*COORDS, F.col("fetched_at").alias("at"), F.lit(0).alias("kind"),
                       F.col("reply_id").alias("id"), F.struct("department", "fetched_at").alias("known")))
    events = lessons.unionByName(replies, allowMissingColumns=True)
    return (last_known(events, COORDS, ["at", "kind", "id"], "known").where("kind = 1")
            .groupBy("home", F.col("id").alias("lesson_id")).agg(F.first("known").alias("known"))
            .select("lesson_id", "known.department", "known.fetched_at"))


def open_pieces(lessons: DataFrame, bookings: DataFrame) -> DataFrame:
    """(meeting_point_id, start, end): the stretches of time in which each lesson could be booked.

    That is from its creation to its start or deletion, except while a booking
    holds it.  Each lesson's row is put after the bookings made before its end, so that
    every row closes the stretch that the rows before it leave open.
    """
    offered = lessons.where("lesson_start_at IS NOT NULL").select(
        "lesson_id", "meeting_point_id", F.col("lesson_created_at").alias("created"),
        F.least("lesson_start_at", F.coalesce("lesson_deleted_at", "lesson_start_at")).alias("closed"))
    offered = (offered.where("created < closed")
               .withColumn("held_from", F.col("closed")).withColumn("held_until", F.col("closed")))
    held = (bookings.select("lesson_id", F.col("booking_created_at").alias("held_from"),
                            F.coalesce("booking_deleted_at", timestamp_literal(NEVER)).alias("held_until"))
            .where("held_from < held_until"))
    lesson = Window.partitionBy("lesson_id")
    before = lesson.orderBy("held_from", "held_until").rowsBetween(Window.unboundedPreceding, -1)
    rows = spread(offered.unionByName(held, allowMissingColumns=True), lessons.count() + bookings.count(), "lesson_id")
    pieces = rows.select(
        F.max("meeting_point_id").over(lesson).alias("meeting_point_id"),
        F.greatest(F.max("created").over(lesson), F.max("held_until").over(before)).alias("start"),
        F.least("held_from", F.max("closed").over(lesson)).alias("end"),
        F.max("created").over(lesson).alias("created"))
    return pieces.where("created IS NOT NULL AND start < end").drop("created")


def peak_open_lessons(spark: SparkSession, root: str) -> DataFrame:
    """The most lessons that were open for booking at one moment in each box department, and when first.

    Openings and closings are summed for each department and moment, and a running
    total over them gives the number that is open after each.
    """
    ds = Dataset(spark, root)
    work_dir(spark)
    pieces = open_pieces(ds.lessons, ds.bookings)
    labelled = join_small(pieces, box_labels(ds), "meeting_point_id", "left")
    change = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                               F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    changes = (labelled.select("department", change.alias("_")).groupBy("department", "_.at")
               .agg(F.sum("_.change").alias("change")).checkpoint())
    totals = running_totals(changes, ["department"], "at", "change", "open")
    # Of equal totals, the one longest before the end of time is the earliest.
    peak = F.max(F.struct("open", (timestamp_literal(NEVER) - F.col("at")).alias("before"), "at"))
    return totals.groupBy("department").agg(peak.alias("peak")).select(
        "department", F.col("peak.open").alias("peak_open"), F.col("peak.at").alias("peak_at"))

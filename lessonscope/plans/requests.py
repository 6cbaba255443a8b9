"""Jobs over typed report requests, and the batch of their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonscope.functions.requests import split_types as split_text
from lessonscope.operators import requests as rq
from lessonscope.operators.departments import lesson_weights, with_instructor_types
from lessonscope.operators.geocoding import build_department_lookup
from lessonscope.operators.joins import join_small
from lessonscope.plans.parameters import DEFAULT_END, DEFAULT_START, DEFAULT_TYPES
from lessonscope.sources.dataset import Dataset


def split_types(spark: SparkSession, root: str) -> DataFrame:
    """Each request's typed types split on single spaces, empty tokens kept."""
    requests = Dataset(spark, root).report_requests
    return requests.select("request_id", split_text("types_text").alias("tokens"))


def known_types(spark: SparkSession, root: str) -> DataFrame:
    """Each request's tokens that are partnership types in use, in order."""
    ds = Dataset(spark, root)
    return rq.known_types(ds.report_requests, ds.instructors)


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dates of each request's range ends; NULL where the text is not a time."""
    return rq.request_dates(Dataset(spark, root).report_requests)


def valid_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Whether each request's range parses and does not run backwards by date."""
    return rq.request_validity(Dataset(spark, root).report_requests)


def resolve_report_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each request validated, or swapped for the default types and range with a flag."""
    ds = Dataset(spark, root)
    return rq.resolve_requests(ds.report_requests, ds.instructors, DEFAULT_TYPES,
                               DEFAULT_START, DEFAULT_END)


def booked_by_type_department_start(ds: Dataset) -> DataFrame:
    """Booked-row weights per (partnership_type, department, lesson_start_at).

    This is every request's input at once: its size is bounded by types x
    departments x distinct start instants, whatever the number of lessons.
    """
    weights = lesson_weights(ds.lessons, ds.bookings, keys={"lesson_start_at":
                                                            F.col("lesson_start_at")})
    weights = weights.filter(F.col("lesson_start_at").isNotNull())
    typed = with_instructor_types(weights, ds.instructors, None, keep_type=True)
    labels = build_department_lookup(ds.meeting_points, ds.geocoder_replies).select(
        "meeting_point_id", "department")
    labelled = join_small(typed, labels, "meeting_point_id")
    return (labelled.groupBy("partnership_type", "department", "lesson_start_at")
            .agg(F.sum("weight").alias("weight")))


def answer_requests(resolved: DataFrame, base: DataFrame) -> DataFrame:
    """(request_id, department, number_lessons) for resolved requests.

    Requests are exploded to one row per distinct type and joined to the
    base on the type, with the range as a join condition; the measured
    request side is broadcast, so the base is not shuffled for the join.
    """
    wanted = resolved.select("request_id", "range_start", "range_end",
                             F.explode(F.array_distinct("types")).alias("partnership_type"))
    cond = ((base["partnership_type"] == wanted["partnership_type"])
            & (base["lesson_start_at"] >= wanted["range_start"])
            & (base["lesson_start_at"] <= wanted["range_end"]))
    joined = join_small(base, wanted, cond)
    return (joined.groupBy("request_id", "department")
            .agg(F.sum("weight").cast("bigint").alias("number_lessons"))
            .filter(F.col("number_lessons") > 0))


def report_request_batch(spark: SparkSession, root: str) -> DataFrame:
    """The geocoded department report of every resolved request, in one job."""
    ds = Dataset(spark, root)
    resolved = rq.resolve_requests(ds.report_requests, ds.instructors, DEFAULT_TYPES,
                                   DEFAULT_START, DEFAULT_END)
    return answer_requests(resolved, booked_by_type_department_start(ds))

"""Department reports: booked lessons per French department.

Departments come from one of three labellings of meeting points: the
stored point-to-department lookup, the first containing bounding box, or
the geocoder's reply for the point's coordinates.  Partnership types only
filter; they group only in the by-type report.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lessonscope.functions.requests import valid_date_range
from lessonscope.operators.boxes import assign_department_by_box
from lessonscope.operators.departments import (counts_by, department_report, lesson_weights,
                                               report_totals, with_instructor_types,
                                               with_point_labels)
from lessonscope.operators.geocoding import build_department_lookup, replies_at
from lessonscope.operators.joins import measured
from lessonscope.plans.outputs import run_folder, stored_path
from lessonscope.plans.parameters import (ALL_PARTNERSHIP_TYPES, DEFAULT_END, DEFAULT_START,
                                          DEFAULT_TYPES, LOOKUP_END, LOOKUP_START)
from lessonscope.sources.csv import read_csv_typed, write_csv
from lessonscope.sources.csv import write_single_csv as publish_file
from lessonscope.sources.dataset import Dataset

log = logging.getLogger(__name__)


def check_request(instructors: DataFrame, types: Sequence[str], start: str, end: str
                  ) -> list[str]:
    """The requested types in use, in order; raises when the request is unusable.

    Only the requested values are looked up, so at most ``len(types)``
    rows come back to the Spark driver.
    """
    spark = instructors.sparkSession
    in_range = valid_date_range(F.lit(start), F.lit(end))
    rows = (instructors.filter(F.col("partnership_type").isin(list(types)))
            .select("partnership_type").distinct().withColumn("_valid", in_range).collect())
    valid = rows[0]["_valid"] if rows else spark.range(1).select(in_range).first()[0]
    if not valid:
        raise ValueError(f"invalid range {start!r} to {end!r}")
    present = {r["partnership_type"] for r in rows}
    kept = [t for t in types if t in present]
    if not kept:
        raise ValueError(f"none of the partnership types {list(types)} is in use")
    return kept


def lookup_report(ds: Dataset, types: Sequence[str], start: str, end: str) -> DataFrame:
    """Department report with labels from the stored lookup."""
    return department_report(ds.lessons, ds.bookings, ds.instructors,
                             ds.point_departments, "departement", types, start, end)


def geocoded_labels(ds: Dataset) -> DataFrame:
    """(meeting_point_id, department) from the geocoder's replies."""
    return build_department_lookup(ds.meeting_points, ds.geocoder_replies).select(
        "meeting_point_id", "department")


def box_labels(ds: Dataset) -> DataFrame:
    """(meeting_point_id, department) from the first containing box."""
    return assign_department_by_box(ds.meeting_points, ds.department_boxes).select(
        "meeting_point_id", "department")


def geocoded_report(ds: Dataset, types: Sequence[str], start: str, end: str) -> DataFrame:
    """Department report with labels from the geocoder's replies.

    The lessons are first summed per meeting point; only the replies to the
    points that are left are parsed.
    """
    weights = with_instructor_types(lesson_weights(ds.lessons, ds.bookings, start, end),
                                    ds.instructors, types)
    weights, fits = measured(weights.groupBy("meeting_point_id").agg(F.sum("weight").alias("weight")))
    used = weights.select("meeting_point_id")
    points = ds.meeting_points.join(F.broadcast(used) if fits else used, "meeting_point_id",
                                    "left_semi")
    labels = build_department_lookup(points, replies_at(ds.geocoder_replies, points))
    return counts_by(with_point_labels(weights, labels, "department"), ["department"])


def _report_and_total(report: DataFrame) -> DataFrame:
    """Store the report and log its matched-row total, counted in the same job."""
    seen = Observation()
    frozen = report.observe(seen, F.sum("number_lessons").alias("total"),
                            F.count(F.lit(1)).alias("groups")).checkpoint(eager=True)
    log.info("matched lessons: %s in %s departments", seen.get["total"] or 0,
             seen.get["groups"])
    return frozen


def department_report_for(spark: SparkSession, root: str, types: Sequence[str], start: str,
                          end: str, labels: str = "geocoded") -> DataFrame:
    """Booked lessons per department for any types and closed range.

    ``labels`` picks the labelling of meeting points: ``"geocoded"``,
    ``"lookup"`` (the stored point_departments) or ``"box"``.  Unknown types
    are dropped; a request with no known type or a backwards range raises
    ``ValueError``.  The matched-row total is logged.
    """
    ds = Dataset(spark, root)
    kept = check_request(ds.instructors, types, start, end)
    if labels == "lookup":
        return _report_and_total(lookup_report(ds, kept, start, end))
    if labels == "geocoded":
        return _report_and_total(geocoded_report(ds, kept, start, end))
    if labels != "box":
        raise ValueError(f"unknown labelling {labels!r}")
    return _report_and_total(department_report(ds.lessons, ds.bookings, ds.instructors,
                                               box_labels(ds), "department", kept, start, end))


def department_report_lookup(spark: SparkSession, root: str) -> DataFrame:
    """All types, 2020-01-01 to 2021-12-27, departments from the stored lookup."""
    ds = Dataset(spark, root)
    types = check_request(ds.instructors, ALL_PARTNERSHIP_TYPES, LOOKUP_START, LOOKUP_END)
    return _report_and_total(lookup_report(ds, types, LOOKUP_START, LOOKUP_END))


def department_report_geocoded(spark: SparkSession, root: str,
                               out_dir: str | None = None) -> DataFrame:
    """SARL, SAS, ME from 2020-05-01 to 2020-05-05, departments by geocoding.

    Replaces the content of the ``departments`` result folder with the
    report as CSV, and publishes it as one ``result_2.csv`` file in a fresh
    run folder.
    """
    ds = Dataset(spark, root)
    types = check_request(ds.instructors, DEFAULT_TYPES, DEFAULT_START, DEFAULT_END)
    frozen = _report_and_total(geocoded_report(ds, types, DEFAULT_START, DEFAULT_END))
    results = out_dir or stored_path(spark, root, "results")
    write_csv(frozen, f"{results}/departments", keep_null=True)
    publish_file(frozen, run_folder(frozen, results), "result_2.csv")
    return frozen


def department_report_box(spark: SparkSession, root: str) -> DataFrame:
    """SARL, SAS, ME from 2020-05-01 to 2020-05-05, departments by bounding box.

    The same question as the geocoded report, answered offline: each
    meeting point takes the first box that strictly contains it, and points
    in no box form the NULL group.
    """
    ds = Dataset(spark, root)
    types = check_request(ds.instructors, DEFAULT_TYPES, DEFAULT_START, DEFAULT_END)
    return department_report(ds.lessons, ds.bookings, ds.instructors, box_labels(ds),
                             "department", types, DEFAULT_START, DEFAULT_END)


def write_single_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish the lookup report as one ``result_2.csv`` and return what reads back."""
    ds = Dataset(spark, root)
    report = lookup_report(ds, ALL_PARTNERSHIP_TYPES, LOOKUP_START, LOOKUP_END)
    folder = run_folder(report, out_dir)
    target = publish_file(report, folder, "result_2.csv")
    return read_csv_typed(spark, target, "department string, number_lessons bigint",
                          keep_null=True)


def lessons_per_department(spark: SparkSession, root: str) -> DataFrame:
    """All booked rows at known points per first-containing-box department."""
    ds = Dataset(spark, root)
    weights = lesson_weights(ds.lessons, ds.bookings)
    return counts_by(with_point_labels(weights, box_labels(ds), "department"), ["department"])


def report_totals_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Matched rows and department groups of the lookup department report."""
    ds = Dataset(spark, root)
    return report_totals(lookup_report(ds, ALL_PARTNERSHIP_TYPES, LOOKUP_START, LOOKUP_END))


def department_report_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The lookup report split by calendar month of the lesson start."""
    ds = Dataset(spark, root)
    month = F.trunc(F.to_date("lesson_start_at"), "month")
    weights = lesson_weights(ds.lessons, ds.bookings, LOOKUP_START, LOOKUP_END,
                             keys={"month": month})
    weights = with_instructor_types(weights, ds.instructors, ALL_PARTNERSHIP_TYPES)
    labelled = with_point_labels(weights, ds.point_departments, "departement", ["month"])
    return counts_by(labelled, ["month", "department"])


def department_report_by_type(spark: SparkSession, root: str) -> DataFrame:
    """The lookup report split by instructor partnership type."""
    ds = Dataset(spark, root)
    weights = lesson_weights(ds.lessons, ds.bookings, LOOKUP_START, LOOKUP_END)
    weights = with_instructor_types(weights, ds.instructors, ALL_PARTNERSHIP_TYPES,
                                    keep_type=True)
    labelled = with_point_labels(weights, ds.point_departments, "departement",
                                 ["partnership_type"])
    return counts_by(labelled, ["partnership_type", "department"])


def department_report_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """The lookup report by type and month, with subtotals per department and a grand total.

    ``all_departments``, ``all_types`` and ``all_months`` tell what a row sums over, as the
    columns summed over are NULL, which a department's label can be as well.  All levels
    come from one pass over the counts.
    """
    ds = Dataset(spark, root)
    weights = lesson_weights(ds.lessons, ds.bookings, LOOKUP_START, LOOKUP_END,
                             keys={"month": F.trunc(F.to_date("lesson_start_at"), "month")})
    weights = with_instructor_types(weights, ds.instructors, ALL_PARTNERSHIP_TYPES, keep_type=True)
    labelled = with_point_labels(weights, ds.point_departments, "departement", ["partnership_type", "month"])
    keys = [F.col(c) for c in ("department", "partnership_type", "month")]
    department, kind, month = keys
    levels = [keys, [department, kind], [department, month], [department], []]
    return (counts_by(labelled, ["department", "partnership_type", "month"]).groupingSets(levels, *keys)
            .agg(*((F.grouping(c) == 1).alias(name) for c, name in zip(
                ("department", "partnership_type", "month"), ("all_departments", "all_types", "all_months"))),
                F.sum("number_lessons").alias("number_lessons")))


def department_label_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Booked lessons per department under box labels beside lookup labels.

    The booked weights are summed per meeting point once and stored; both
    labellings start from that points-sized table.
    """
    ds = Dataset(spark, root)
    weights = lesson_weights(ds.lessons, ds.bookings, LOOKUP_START, LOOKUP_END)
    weights = with_instructor_types(weights, ds.instructors, ALL_PARTNERSHIP_TYPES)
    weights = (weights.groupBy("meeting_point_id").agg(F.sum("weight").alias("weight"))
               .checkpoint(eager=True))
    by_box = counts_by(with_point_labels(weights, box_labels(ds), "department"),
                       ["department"]).withColumnRenamed("number_lessons", "by_box")
    by_lookup = counts_by(with_point_labels(weights, ds.point_departments, "departement"),
                          ["department"]).withColumnRenamed("number_lessons", "by_lookup")
    joined = by_box.join(by_lookup, by_box["department"].eqNullSafe(by_lookup["department"]),
                         "full")
    return joined.select(F.coalesce(by_box["department"], by_lookup["department"])
                         .alias("department"),
                         F.coalesce("by_box", F.lit(0)).cast("bigint").alias("by_box"),
                         F.coalesce("by_lookup", F.lit(0)).cast("bigint").alias("by_lookup"))

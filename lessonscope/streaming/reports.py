"""Streaming reports: department counts, instructor milestones and request answers.

Each ``start_*`` function starts a query on a stream of new Parquet files
and returns the running ``StreamingQuery``; ``checkpoint`` and ``result``
are folders on shared storage, and restarting with the same ones resumes
after the last committed batch.  The ``stream_*`` functions stream a
dataset's table file through once and return the final result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessonscope.operators.bookings import live_bookings, live_lessons
from lessonscope.operators.joins import join_small
from lessonscope.operators.ranking import first_per_group, nth_per_group
from lessonscope.operators.requests import resolve_requests, types_in_use
from lessonscope.plans.parameters import (DEFAULT_END, DEFAULT_START, DEFAULT_TYPES,
                                          MILESTONE_LESSON)
from lessonscope.plans.requests import answer_requests, booked_by_type_department_start
from lessonscope.session import work_dir
from lessonscope.sources.dataset import TABLE_SCHEMAS, Dataset, table_path
from lessonscope.streaming.sink import batch_writer, read_all, read_latest, read_table, table_writer

COUNTS_SCHEMA = "department string, number_lessons bigint"
ANSWER_SCHEMA = "request_id bigint, department string, number_lessons bigint"


def stream_table(spark: SparkSession, source: str, table: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(TABLE_SCHEMAS[table])
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def start_writing(df: DataFrame, mode: str, checkpoint: str, writer, available_now: bool
           ) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.foreachBatch(writer)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def lesson_department_weights(lessons: DataFrame, point_departments: DataFrame) -> DataFrame:
    """(lesson_id, department, weight): live lesson rows times their lookup rows."""
    lesson = (live_lessons(lessons).groupBy("lesson_id", "meeting_point_id")
              .agg(F.count(F.lit(1)).alias("_lessons")))
    labels = (point_departments.groupBy("meeting_point_id", "departement")
              .agg(F.count(F.lit(1)).alias("_labels")))
    return (join_small(lesson, labels, "meeting_point_id")
            .groupBy("lesson_id", F.col("departement").alias("department"))
            .agg(F.sum(F.col("_lessons") * F.col("_labels")).alias("weight")))


def start_department_counts(spark: SparkSession, bookings_source: str, lessons: DataFrame,
                            point_departments: DataFrame, checkpoint: str, result: str,
                            files_per_batch: int = 1, available_now: bool = False
                            ) -> StreamingQuery:
    """Booked-lesson counts per stored lookup department, kept up to date.

    The fixed side is reduced once, before the stream starts, to a stored
    narrow table of (lesson, department, weight); each batch of live
    bookings joins it, the per-department sums live in the query's state,
    and each batch writes the complete (small) table of counts.
    """
    work_dir(spark)
    weights = lesson_department_weights(lessons, point_departments).checkpoint(eager=True)
    bookings = live_bookings(stream_table(spark, bookings_source, "bookings", files_per_batch))
    counts = (bookings.select("lesson_id").join(weights, "lesson_id")
              .groupBy("department").agg(F.sum("weight").alias("number_lessons")))
    return start_writing(counts, "complete", checkpoint, batch_writer(result), available_now)


def department_counts_result(spark: SparkSession, result: str) -> DataFrame:
    """Counts as of the latest committed batch."""
    return read_latest(spark, result, COUNTS_SCHEMA, ["department"])


STARTS_SCHEMA = "instructor_id bigint, lesson_start_at timestamp_ntz"


def start_instructor_milestones(spark: SparkSession, bookings_source: str, lessons: DataFrame,
                                checkpoint: str, result: str, n: int = MILESTONE_LESSON,
                                files_per_batch: int = 1, available_now: bool = False
                                ) -> StreamingQuery:
    """When each instructor's n-th booked lesson starts, as bookings arrive.

    The stored table holds each instructor's n earliest booked starts.  Every batch
    adds its own and cuts them to n again, before the shuffle too, so a busy
    instructor never lands whole in one task.  A late booking of an earlier lesson
    moves the answer.  The fixed lessons are reduced once to a stored narrow table
    before the stream starts.
    """
    work_dir(spark)
    bookings = live_bookings(stream_table(spark, bookings_source, "bookings", files_per_batch))
    lesson = (live_lessons(lessons).filter(F.col("lesson_start_at").isNotNull()
                                           & F.col("instructor_id").isNotNull())
              .select("lesson_id", "instructor_id", "lesson_start_at")).checkpoint(eager=True)

    def earliest(batch: DataFrame, before: DataFrame) -> DataFrame:
        booked = join_small(lesson, batch, "lesson_id").select("instructor_id", "lesson_start_at")
        return first_per_group(booked.unionByName(before), "instructor_id", ["lesson_start_at"], n)
    return start_writing(bookings.select("lesson_id"), "append", checkpoint,
                         table_writer(result, STARTS_SCHEMA, earliest), available_now)


def instructor_milestones_result(spark: SparkSession, result: str,
                                 n: int = MILESTONE_LESSON) -> DataFrame:
    """Milestones as of the latest committed batch."""
    return nth_per_group(read_table(spark, result, STARTS_SCHEMA), "instructor_id", ["lesson_start_at"], n)


def start_report_requests(spark: SparkSession, requests_source: str, ds: Dataset,
                          checkpoint: str, result: str, files_per_batch: int = 1,
                          available_now: bool = False) -> StreamingQuery:
    """Answer each arriving report request with its geocoded department report.

    The booked-lesson base (per type, department and start) and the types
    in use are computed once and stored before the stream starts; each batch
    of requests is resolved and answered against them.
    """
    base = booked_by_type_department_start(ds).checkpoint(eager=True)
    known = types_in_use(ds.instructors)
    requests = stream_table(spark, requests_source, "report_requests", files_per_batch)

    def answer(batch: DataFrame, _):
        resolved = resolve_requests(batch, None, DEFAULT_TYPES, DEFAULT_START, DEFAULT_END,
                                    types=known)
        return answer_requests(resolved, base)
    return start_writing(requests, "append", checkpoint, batch_writer(result, answer), available_now)


def report_answers_result(spark: SparkSession, result: str) -> DataFrame:
    """Every answered request's department counts."""
    return read_all(spark, result, ANSWER_SCHEMA).drop("batch_id")


def table_files(root: str, name: str) -> str:
    """Stream source for a dataset table: its file, or its folder of part files."""
    return table_path(root, name) + "*"


def _run_folder(spark: SparkSession, name: str) -> tuple[str, str]:
    base = f"{work_dir(spark)}/streams/{name}-{uuid.uuid4().hex[:12]}"
    return f"{base}/checkpoint", f"{base}/result"


def stream_department_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the dataset's bookings through the department counts."""
    ds = Dataset(spark, root)
    checkpoint, result = _run_folder(spark, "department_counts")
    start_department_counts(spark, table_files(root, "bookings"), ds.lessons,
                            ds.point_departments, checkpoint, result,
                            available_now=True).awaitTermination()
    return department_counts_result(spark, result)


def stream_instructor_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Stream the dataset's bookings through the instructor milestones."""
    ds = Dataset(spark, root)
    checkpoint, result = _run_folder(spark, "instructor_milestones")
    start_instructor_milestones(spark, table_files(root, "bookings"), ds.lessons, checkpoint,
                                result, available_now=True).awaitTermination()
    return instructor_milestones_result(spark, result)


def stream_report_requests(spark: SparkSession, root: str) -> DataFrame:
    """Stream the dataset's report requests through the request answers."""
    ds = Dataset(spark, root)
    checkpoint, result = _run_folder(spark, "report_requests")
    start_report_requests(spark, table_files(root, "report_requests"), ds, checkpoint, result,
                          available_now=True).awaitTermination()
    return report_answers_result(spark, result)

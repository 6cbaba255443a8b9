"""A stream of lessons that are still unbooked a day before they start.

Lessons and bookings arrive as two streams and meet by lesson.  A lesson is settled
once both streams have passed its deadline; until then its state is the lesson and
whether a booking holds it at the deadline.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lessonscope.functions.predicates import timestamp_literal
from lessonscope.functions.times import wall_clock
from lessonscope.session import work_dir
from lessonscope.sources.dataset import TABLE_SCHEMAS
from lessonscope.streaming.reports import start_writing, stream_table
from lessonscope.streaming.sink import batch_writer, read_all

UNBOOKED_SCHEMA = ("lesson_id bigint, instructor_id bigint, meeting_point_id bigint, "
                   "lesson_start_at timestamp_ntz")
NOTICE = dt.timedelta(hours=24)
# How much later than others a row may arrive, and how long a booking waits for
# its lesson to arrive.
LATENESS = "1 hour"
PATIENCE = dt.timedelta(days=60)

# Lessons are kept in this many groups, as one update for each lesson would cost
# far more than its work.  A group should hold some hundred waiting lessons at most.
GROUPS = 512

# The state is whole numbers only: times are microseconds of the wall clock, and
# NONE stands for NULL.
NONE, FOREVER = -2 ** 63, 2 ** 63 - 1
LESSON = ["lesson_id", "instructor_id", "meeting_point_id", "start"]
HOLD = ["lesson_id", "held_from", "held_until"]
FOUND_SCHEMA = ", ".join(f"{c} bigint" for c in LESSON)
# Lessons with a mark if booked, then the bookings whose lesson hasn't come yet.
STATE_SCHEMA = "lessons array<bigint>, holds array<bigint>"
EPOCH = "1970-01-01 00:00:00"
# Dates the rows that end the streams, later than any deadline.
END_OF_TIME = dt.datetime(2200, 1, 1)


def _settle(notice: int, patience: int):
    """State update that reports the lessons of a group whose deadline has passed unbooked."""
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        stored = state.get if state.exists else ([], [])
        lessons = np.array(stored[0], np.int64).reshape(-1, len(LESSON) + 1)
        holds = np.array(stored[1], np.int64).reshape(-1, len(HOLD))
        for rows in batches:
            rows = rows[rows["lesson_id"] != NONE]  # without those that end the streams
            is_lesson = rows["start"] != NONE
            lessons = np.concatenate([lessons, rows.loc[is_lesson, LESSON].assign(booked=0).to_numpy(np.int64)])
            holds = np.concatenate([holds, rows.loc[~is_lesson, HOLD].to_numpy(np.int64)])
        # Each lesson once, in order; what the state knows comes first.
        ids, first = np.unique(lessons[:, 0], return_index=True)
        lessons = lessons[first]
        deadline = lessons[:, 3] - notice
        at = np.searchsorted(ids, holds[:, 0])
        known = np.isin(holds[:, 0], ids)
        at, of_known = at[known], holds[known]
        holding = (of_known[:, 1] <= deadline[at]) & (deadline[at] < of_known[:, 2])
        lessons[at[holding], 4] = 1

        passed = state.getCurrentWatermarkMs() * 1000
        due = deadline < passed
        found = lessons[due & (lessons[:, 4] == 0), :4]
        lessons, holds = lessons[~due], holds[~known & (holds[:, 1] + patience >= passed)]
        if len(lessons) or len(holds):
            state.update((lessons.ravel().tolist(), holds.ravel().tolist()))
            next_due = min([*deadline[~due], *(holds[:, 1] + patience)])
            state.setTimeoutTimestamp(max(int(next_due), passed) // 1000 + 1)
        elif state.exists:
            state.remove()
        if len(found):
            yield pd.DataFrame(found, columns=LESSON)
    return update


def start_unbooked_lessons(spark: SparkSession, lessons_source: str, bookings_source: str,
                           checkpoint: str, result: str, notice: dt.timedelta = NOTICE,
                           lateness: str = LATENESS, patience: dt.timedelta = PATIENCE,
                           groups: int = GROUPS, tasks: int = 1, files_per_batch: int = 1,
                           available_now: bool = False) -> StreamingQuery:
    """Report each lesson that no booking holds ``notice`` before its start.

    A lesson counts if it was created by then and not deleted; a cancelled booking doesn't
    hold it.  Each stream should be roughly in order of creation: rows that come
    more than ``lateness`` behind both streams are ignored, as are repeated rows.  Lessons are
    forgotten once settled, and bookings whose lesson hasn't come within ``patience``.
    At least ``tasks`` tasks share the groups of a batch, or as many as the session's shuffles
    have; larger batches need more.  Neither number can change between runs with the same checkpoint.
    """
    work_dir(spark)
    deadline = F.col("lesson_start_at") - F.lit(notice)
    stands = ((F.col("lesson_created_at") <= deadline)
              & (F.col("lesson_deleted_at").isNull() | (F.col("lesson_deleted_at") > deadline)))
    lessons = (stream_table(spark, lessons_source, "lessons", files_per_batch)
               .where(F.col("lesson_created_at").isNotNull() & (F.col("lesson_id").isNull() | stands)))
    bookings = (stream_table(spark, bookings_source, "bookings", files_per_batch)
                .where("booking_created_at < booking_deleted_at OR "
                       "(booking_created_at IS NOT NULL AND booking_deleted_at IS NULL)"))

    def known(column: Column, otherwise: int = NONE) -> Column:
        return F.coalesce(column, F.lit(otherwise))

    def arrivals(rows: DataFrame, created: str, values: dict[str, Column]) -> DataFrame:
        numbers = [values.get(c, F.lit(NONE)).alias(c) for c in LESSON[1:] + HOLD[1:]]
        return rows.select(F.pmod(F.xxhash64("lesson_id"), F.lit(groups)).alias("group"),
                           known(F.col("lesson_id")).alias("lesson_id"), *numbers,
                           wall_clock(created).alias("happened")).withWatermark("happened", lateness)
    events = arrivals(lessons, "lesson_created_at", {
        "instructor_id": known(F.col("instructor_id")), "meeting_point_id": known(F.col("meeting_point_id")),
        "start": known(F.unix_micros(wall_clock("lesson_start_at")))}).unionByName(
        arrivals(bookings, "booking_created_at", {
            "held_from": known(F.unix_micros(wall_clock("booking_created_at"))),
            "held_until": known(F.unix_micros(wall_clock("booking_deleted_at")), FOREVER)}))
    second = dt.timedelta(microseconds=1)
    found = events.groupBy("group").applyInPandasWithState(
        _settle(notice // second, patience // second), FOUND_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout)
    since = F.make_dt_interval(secs=(F.col("start").cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)"))
    found = found.select("lesson_id", *(F.nullif(F.col(c), F.lit(NONE)).alias(c) for c in LESSON[1:3]),
                         (timestamp_literal(EPOCH) + since).alias("lesson_start_at"))
    # A stream takes this setting as it starts.
    shuffles = "spark.sql.shuffle.partitions"
    before = spark.conf.get(shuffles)
    spark.conf.set(shuffles, str(max(tasks, int(before))))
    try:
        return start_writing(found, "append", checkpoint, batch_writer(result), available_now)
    finally:
        spark.conf.set(shuffles, before)


def end_streams(spark: SparkSession, lessons_source: str, bookings_source: str) -> None:
    """Land one row without a lesson in each folder, dated after all deadlines.

    The next run then settles every lesson that still waits.  Nothing can follow it.
    """
    for table, folder, created in (("lessons", lessons_source, "lesson_created_at"),
                                   ("bookings", bookings_source, "booking_created_at")):
        names = [c.split()[0] for c in TABLE_SCHEMAS[table].split(", ")]
        row = tuple(END_OF_TIME if name == created else None for name in names)
        spark.createDataFrame([row], TABLE_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def unbooked_lessons_result(spark: SparkSession, result: str) -> DataFrame:
    """Every lesson reported so far."""
    return read_all(spark, result, UNBOOKED_SCHEMA).drop("batch_id")

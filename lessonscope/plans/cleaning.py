"""Writes a cleaned copy of the booking tables and accounts for every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonscope.operators.joins import join_small
from lessonscope.plans.outputs import run_folder, stored_path
from lessonscope.sources.dataset import Dataset, read_table, table_path


def _missing(column: str, seen: str, what: str) -> Column:
    return (F.when(F.col(column).isNull(), f"{what} missing")
            .when(F.col(seen).isNull(), f"{what} unknown"))


def clean_dataset(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Drop repeated rows, set unresolvable ones aside, and count both per table.

    Writes ``<out>/<table>.parquet`` for lessons, bookings, instructors and
    meeting points, so that ``out`` is a dataset root itself, and the rows set
    aside with their ``reason`` under ``<out>/quarantine``.  A lesson needs a
    known instructor and meeting point, a booking a lesson that was written.
    ``out_dir`` must not hold these tables yet; by default it is a new folder.
    """
    ds = Dataset(spark, root)
    out = out_dir or run_folder(spark, stored_path(spark, root, "cleaned"))
    aside = f"{out}/quarantine"

    for name in ("instructors", "meeting_points"):
        ds.table(name).distinct().write.parquet(table_path(out, name))

    def ids(name: str, column: str, flag: str) -> DataFrame:
        return read_table(spark, out, name).select(column).distinct().withColumn(flag, F.lit(True))

    def write(name: str, judged: DataFrame) -> None:
        judged = judged.checkpoint()
        columns = ds.table(name).columns
        judged.where("reason IS NULL").select(columns).write.parquet(table_path(out, name))
        judged.where("reason IS NOT NULL").select(*columns, "reason").write.parquet(
            table_path(aside, name))

    lessons = join_small(ds.lessons.distinct(), ids("instructors", "instructor_id", "_taught"),
                         "instructor_id", "left")
    lessons = join_small(lessons, ids("meeting_points", "meeting_point_id", "_placed"),
                         "meeting_point_id", "left")
    reasons = F.concat_ws(", ", _missing("instructor_id", "_taught", "instructor"),
                          _missing("meeting_point_id", "_placed", "meeting point"))
    write("lessons", lessons.withColumn("reason", F.nullif(reasons, F.lit(""))))
    bookings = ds.bookings.distinct().join(ids("lessons", "lesson_id", "_given"), "lesson_id", "left")
    write("bookings", bookings.withColumn("reason", _missing("lesson_id", "_given", "lesson")))

    counts = []
    for name in ("lessons", "bookings", "instructors", "meeting_points"):
        read, written = ds.table(name).count(), read_table(spark, out, name).count()
        judged = name in ("lessons", "bookings")
        quarantined = spark.read.parquet(table_path(aside, name)).count() if judged else 0
        counts.append((name, read, read - quarantined - written, quarantined, written))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, repeats_dropped bigint, "
                                         "rows_quarantined bigint, rows_written bigint")

"""A per-batch Parquet sink that tolerates replays, and its readers."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonscope.sources import files

_BATCH = re.compile(r"^batch-(\d{12})$")


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch-{batch_id:012d}"


def _committed(spark: SparkSession, folder: str) -> str | None:
    """The first committed output in a batch's folder."""
    return next((f"{folder}/{name}" for name in files.list_names(spark, folder)
                 if files.exists(spark, f"{folder}/{name}/_SUCCESS")), None)


def committed_batches(spark: SparkSession, path: str) -> dict[int, str]:
    """Batch id -> folder of its first committed output."""
    ids = [int(m.group(1)) for m in map(_BATCH.match, files.list_names(spark, path)) if m]
    found = {i: _committed(spark, _batch_folder(path, i)) for i in ids}
    return {i: folder for i, folder in found.items() if folder}


def batch_writer(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch once under ``path``.

    A batch that is replayed after a stop is still read in full, since a
    stateful query commits its state only once its rows have been read.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _committed(spark, _batch_folder(path, batch_id)):
            batch.write.format("noop").mode("overwrite").save()
            return
        out = transform(batch, batch_id) if transform else batch
        out.write.parquet(f"{_batch_folder(path, batch_id)}/{uuid.uuid4().hex[:12]}")
    return write


def table_writer(path: str, schema: str, updated: Callable[[DataFrame, DataFrame], DataFrame]):
    """A ``foreachBatch`` function that brings a stored table up to date with each batch.

    ``updated`` makes the new table from the batch and the table as the batch before left
    it, so a batch that is replayed starts from the same table again.  Of the tables
    written in this run the last three stay, as a reader may still be at an older one.
    """
    written: list[int] = []

    def update(batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        while written and written[0] < batch_id - 2:
            files.remove_own(spark, _batch_folder(path, written.pop(0)))
        written.append(batch_id)
        before = _committed(spark, _batch_folder(path, batch_id - 1)) if batch_id else None
        if batch_id and not before:
            raise FileNotFoundError(f"{path} lacks the table of batch {batch_id - 1}")
        return updated(batch, spark.read.schema(schema).parquet(before) if before
                       else spark.createDataFrame([], schema))
    return batch_writer(path, update)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table as the latest committed batch left it."""
    batches = committed_batches(spark, path)
    return (spark.read.schema(schema).parquet(batches[max(batches)]) if batches
            else spark.createDataFrame([], schema))


def read_all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every committed batch's rows, with their ``batch_id``."""
    folders = list(committed_batches(spark, path).values())
    if not folders:
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    batch_id = F.regexp_extract(F.col("_metadata.file_path"), r"batch-(\d{12})/", 1)
    return (spark.read.schema(schema).parquet(*folders)
            .withColumn("batch_id", batch_id.cast("bigint")))


def read_latest(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest committed batch."""
    rows = read_all(spark, path, schema)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])

"""The corpus tables and the columns the operators read from them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonscope.session import work_dir


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the corpus folder, lazily, with all its columns."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(table: DataFrame, path: str) -> DataFrame:
    """The table, written once to ``path``; the shuffles that made it are removed from the executors' disks."""
    spark, cleaned = table.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleaned)
    spark.conf.set(cleaned, "true")
    try:
        table.write.parquet(path)
    finally:
        spark.conf.set(cleaned, before)
    return spark.read.parquet(path)


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a unique number each, and the name of its column.

    They are stored once in the shared folder, so a row has the same number
    whenever it is read.
    """
    name = "row_key"
    while name in docs.columns:
        name += "_"
    path = f"{work_dir(docs.sparkSession)}/keyed-{uuid.uuid4().hex}"
    docs.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path), name


def whole_text(column: str = "text") -> Column:
    """The text of a row; a null text counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def remainder(column: str, modulus: int) -> Column:
    """CRC-32 of an identifier's decimal text, modulo ``modulus``.

    Splits identifiers into repeatable folds.  A null identifier gives null.
    """
    return F.crc32(F.col(column).cast("string").cast("binary")) % F.lit(modulus)

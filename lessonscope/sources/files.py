"""Small filesystem helpers over the Hadoop FileSystem API.

Paths may live on any filesystem Spark can reach (local, HDFS, object
stores); only metadata calls go through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def filesystem(spark: SparkSession, path: str):
    """The Hadoop FileSystem and Path for ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hpath = filesystem(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the entries of folder ``path`` (none if absent)."""
    fs, hpath = filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move one file; a local checksum sidecar stays behind with the source."""
    fs, hsrc = filesystem(spark, src)
    _, hdst = filesystem(spark, dst)
    checksummed = spark.sparkContext._jvm.org.apache.hadoop.fs.ChecksumFileSystem
    if checksummed._java_lang_class.isInstance(fs):
        fs = fs.getRawFileSystem()
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not move {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, hpath = filesystem(spark, path)
    fs.delete(hpath, True)

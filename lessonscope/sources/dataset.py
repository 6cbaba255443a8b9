"""The lesson dataset: eight tables, in a folder or in a catalog namespace.

A dataset root is a folder holding ``<name>.parquet`` for each table,
``csv:<folder>`` naming an exported dataset with a folder ``<name>`` of headed
CSV for each table, or ``catalog:<namespace>`` naming a namespace of the
session's catalog where the tables are registered.  Tables are read lazily, so filters and column
selections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The dataset's tables and their columns, as the warehouse exports them.
TABLE_SCHEMAS = {
    "lessons": "lesson_id bigint, instructor_id bigint, meeting_point_id bigint, "
               "lesson_start_at timestamp_ntz, lesson_created_at timestamp_ntz, "
               "lesson_deleted_at timestamp_ntz",
    "bookings": "booking_id bigint, lesson_id bigint, booking_created_at timestamp_ntz, "
                "booking_deleted_at timestamp_ntz",
    "instructors": "instructor_id bigint, partnership_type string",
    "meeting_points": "meeting_point_id bigint, mp_latitude double, mp_longitude double",
    "department_boxes": "line_no int, department_code string, north_latitude double, "
                        "south_latitude double, east_longitude double, west_longitude double",
    "geocoder_replies": "reply_id bigint, mp_latitude double, mp_longitude double, "
                        "status int, body string, fetched_at timestamp_ntz",
    "point_departments": "meeting_point_id bigint, mp_latitude double, mp_longitude double, "
                         "departement string",
    "report_requests": "request_id bigint, types_text string, start_text string, "
                       "end_text string, submitted_at timestamp_ntz",
}

TABLE_NAMES = tuple(TABLE_SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Location of one table under the dataset root."""
    return f"{root.rstrip('/')}/{name}.parquet"


CATALOG_PREFIX = "catalog:"
CSV_PREFIX = "csv:"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the dataset in full, as stored."""
    if name not in TABLE_SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    if root.startswith(CATALOG_PREFIX):
        columns = [c.split()[0] for c in TABLE_SCHEMAS[name].split(", ")]
        return spark.table(f"{root[len(CATALOG_PREFIX):]}.{name}").select(*columns)
    if root.startswith(CSV_PREFIX):
        from lessonscope.sources.csv import read_csv_typed
        folder = f"{root[len(CSV_PREFIX):].rstrip('/')}/{name}"
        return read_csv_typed(spark, folder, TABLE_SCHEMAS[name], keep_null=True)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class Dataset:
    """Lazy access to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_tables(spark: SparkSession, root: str) -> DataFrame:
    """Names of the dataset's tables present under ``root``.

    Only this dataset's table names count; other files in the folder, or
    views and temporary objects in the namespace, are not tables of it.  The
    listing is a metadata call, not a data scan.
    """
    if root.startswith(CATALOG_PREFIX):
        namespace = root[len(CATALOG_PREFIX):]
        present = [(t.name,) for t in spark.catalog.listTables(namespace)
                   if t.name in TABLE_SCHEMAS and not t.isTemporary
                   and t.tableType != "VIEW"]
        return spark.createDataFrame(sorted(present), "table_name string")
    exported = root.startswith(CSV_PREFIX)
    fs, hroot = _filesystem(spark, root.removeprefix(CSV_PREFIX))
    present = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        table = name if exported else name.removesuffix(".parquet")
        if table in TABLE_SCHEMAS and (exported or name != table):
            present.append((table,))
    return spark.createDataFrame(sorted(present), "table_name string")

"""CSV sources and sinks.

Written CSV is RFC 4180 style: a header line, commas, fields quoted with
``"`` when needed and quotes doubled.  Text keeps its leading and trailing
spaces.  Where NULL and the empty text must stay apart, NULL is written as an
empty field and the empty text as ``""``; timestamps keep their microseconds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lessonscope.sources import files
from lessonscope.sources.dataset import list_tables, read_table

# What the reader takes for NULL besides an empty field: control characters
# that no export holds, so that any text such as ``\\N`` stays text.
UNUSED_TEXT = "\x00\x01\x00"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


KEEP_NULL_WRITING = {"nullValue": "", "emptyValue": '""'}
KEEP_NULL_READING = {"nullValue": UNUSED_TEXT, "emptyValue": ""}


def read_csv_typed(spark: SparkSession, path: str, schema: str,
                   keep_null: bool = False) -> DataFrame:
    """Read headed CSV with a declared schema; codes such as ``01`` stay text.

    Only a table with text columns can hold line breaks inside fields, for
    which Spark must read each file whole; the files of other tables are split
    over several tasks.
    """
    free_text = any(isinstance(f.dataType, StringType) for f in StructType.fromDDL(schema))
    return (spark.read.options(**READ_OPTIONS, **(KEEP_NULL_READING if keep_null else {}))
            .option("multiLine", free_text).schema(schema).csv(path))


def read_csv_strings(spark: SparkSession, path: str, free_text: bool = True) -> DataFrame:
    """Read headed CSV with every column as text, named as in the header.

    Empty fields read as NULL.  Without ``free_text`` no field holds a line
    break, so that large files are split over several tasks.
    """
    return spark.read.options(**READ_OPTIONS).option("multiLine", free_text).csv(path)


def write_csv(df: DataFrame, folder: str, keep_null: bool = False,
              mode: str = "overwrite") -> None:
    """Write ``df`` as headed CSV part files into ``folder``.

    The default mode replaces the folder's content; ``mode="errorifexists"``
    refuses to touch an existing folder.
    """
    df.write.mode(mode).options(**WRITE_OPTIONS, **(KEEP_NULL_WRITING if keep_null else {})).csv(folder)


def write_single_csv(df: DataFrame, folder: str, file_name: str,
                     keep_null: bool = True) -> str:
    """Publish a report-sized ``df`` as exactly one headed CSV file.

    The rows are gathered into one task, so this is for results (reports,
    milestones), not for tables.  A staging folder made here is removed
    afterwards; an existing published file is never overwritten.
    """
    spark = df.sparkSession
    target = f"{folder.rstrip('/')}/{file_name}"
    if files.exists(spark, target):
        raise FileExistsError(target)
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    df.coalesce(1).write.options(**WRITE_OPTIONS, **(KEEP_NULL_WRITING if keep_null else {})).csv(staging)
    parts = [n for n in files.list_names(spark, staging)
             if n.startswith("part-") and n.endswith(".csv")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part file, found {len(parts)}")
    files.rename(spark, f"{staging}/{parts[0]}", target)
    files.remove_own(spark, staging)
    return target


def export_dataset(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write every table of the dataset as headed CSV under ``out_dir/<name>``.

    Returns a manifest (table_name, row_count).  Counts are observed while
    writing, so each table is read once.  Existing table folders are never
    replaced: the export fails instead.
    """
    names = [r.table_name for r in list_tables(spark, root).collect()]
    manifest = []
    for name in names:
        seen = Observation(f"export_{name}")
        table = read_table(spark, root, name).observe(seen, F.count(F.lit(1)).alias("rows"))
        write_csv(table, f"{out_dir.rstrip('/')}/{name}", keep_null=True, mode="errorifexists")
        manifest.append((name, int(seen.get["rows"])))
    return spark.createDataFrame(manifest, "table_name string, row_count bigint")


# Headers of the published French department bounding-box file, in file
# order, and the dataset columns they hold (the apostrophes are U+2019).
DEPARTMENT_FILE_HEADERS = {
    "Departement": "department_code",
    "Latitude la plus au nord": "north_latitude",
    "Latitude la plus au sud": "south_latitude",
    "Longitude la plus à l’est": "east_longitude",
    "Longitude la plus à l’ouest": "west_longitude",
}


def read_department_boxes_csv(spark: SparkSession, path: str) -> DataFrame:
    """The department bounding-box file as a ``department_boxes`` table.

    Codes stay text (``01``, ``2A``); bounds are doubles; ``line_no`` is the
    line's position in the file, which decides between overlapping boxes.
    The file holds one line per department, so numbering its lines in one
    ordered pass is cheap.
    """
    schema = ", ".join(f"`{h}` {'string' if c == 'department_code' else 'double'}"
                       for h, c in DEPARTMENT_FILE_HEADERS.items())
    raw = read_csv_typed(spark, path, schema)
    renamed = raw.select(*[F.col(f"`{h}`").alias(c) for h, c in DEPARTMENT_FILE_HEADERS.items()])
    in_file_order = Window.orderBy(F.monotonically_increasing_id())
    numbered = renamed.withColumn("line_no", F.row_number().over(in_file_order).cast("int"))
    return numbered.select("line_no", *DEPARTMENT_FILE_HEADERS.values())

"""Jobs on meeting points as places, and the department label each can rely on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonscope.operators import places
from lessonscope.operators.joins import join_small
from lessonscope.plans.departments import box_labels, geocoded_labels
from lessonscope.plans.outputs import stored_path
from lessonscope.sources import store
from lessonscope.sources.dataset import Dataset


def merge_meeting_points(spark: SparkSession, root: str) -> DataFrame:
    """Every meeting point with its place: points within 100 m, and chains of them."""
    return places.merge_meeting_points(Dataset(spark, root).meeting_points)


def _usable(label: Column | str) -> Column:
    """The label if it is a department code, else NULL."""
    label = F.col(label) if isinstance(label, str) else label
    return F.when(label.rlike(r"\A([0-9]{2}|2A|2B)\z"), label)


def trusted_department_lookup(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """One department per meeting point and the source it came from, stored for reports.

    The geocoder's latest reply comes first, then the older stored lookup if
    its labels for the point agree, then the first containing box.  The result
    is stored as a new version.
    """
    ds = Dataset(spark, root)
    label = _usable("departement")
    stored = (ds.point_departments.groupBy("meeting_point_id")
              .agg(F.min(label).alias("lowest"), F.max(label).alias("highest"))
              .select("meeting_point_id", F.when(F.col("lowest") == F.col("highest"), F.col("lowest"))
                      .alias("lookup")))
    labelled = ds.meeting_points.select("meeting_point_id")
    for source, labels in (
            ("geocoder", geocoded_labels(ds).select("meeting_point_id", _usable("department").alias("geocoder"))),
            ("lookup", stored),
            ("box", box_labels(ds).select("meeting_point_id", _usable("department").alias("box")))):
        labelled = join_small(labelled, labels.where(F.col(source).isNotNull()), "meeting_point_id", "left")
    sources = ("geocoder", "lookup", "box")
    result = labelled.select("meeting_point_id", F.coalesce(*sources).alias("department"),
                             F.coalesce(*[F.when(F.col(s).isNotNull(), s) for s in sources]).alias("source"))
    return spark.read.parquet(store.write_version(result, path or stored_path(spark, root, "trusted_departments")))

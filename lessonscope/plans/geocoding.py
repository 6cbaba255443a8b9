"""Jobs around reverse geocoding and the stored point-to-department lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonscope.functions.replies import department_from_reply, postcode_from_reply
from lessonscope.operators import geocoding as geo
from lessonscope.plans.outputs import stored_path
from lessonscope.session import work_dir
from lessonscope.sources import store
from lessonscope.sources.dataset import Dataset


def postcode_from_json(spark: SparkSession, root: str) -> DataFrame:
    """Each logged reply's first-result postcode when the reply succeeded, else NULL."""
    replies = Dataset(spark, root).geocoder_replies
    return replies.select("reply_id", postcode_from_reply("status", "body").alias("postcode"))


def department_from_postcode(spark: SparkSession, root: str) -> DataFrame:
    """Each logged reply's department: the postcode's first two characters, else ''."""
    replies = Dataset(spark, root).geocoder_replies
    return replies.select("reply_id", department_from_reply("status", "body").alias("department"))


def geocode_query_text(spark: SparkSession, root: str) -> DataFrame:
    """The text a geocoding request sends for each meeting point: ``<lat>+<lon>``."""
    return geo.geocode_query_text(Dataset(spark, root).meeting_points)


def reverse_geocode(spark: SparkSession, root: str) -> DataFrame:
    """Each lesson at a known meeting point with its geocoded department."""
    ds = Dataset(spark, root)
    return geo.reverse_geocode(ds.lessons, ds.meeting_points, ds.geocoder_replies)


def geocoder_reply_health(spark: SparkSession, root: str) -> DataFrame:
    """Per HTTP status: replies logged and replies that yield a department."""
    replies = Dataset(spark, root).geocoder_replies
    postcode = postcode_from_reply("status", "body")
    usable = F.when(F.length(postcode) >= 1, 1).otherwise(0)
    return replies.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("replies"),
                                         F.sum(usable).cast("bigint").alias("usable"))


def lookup_path(spark: SparkSession, root: str) -> str:
    """Where the dataset's stored point-to-department lookup lives."""
    return stored_path(spark, root, "department_lookup")


def build_department_lookup(spark: SparkSession, root: str,
                            path: str | None = None) -> DataFrame:
    """Geocode every meeting point, store the lookup as a new version, return it."""
    ds = Dataset(spark, root)
    lookup = geo.build_department_lookup(ds.meeting_points, ds.geocoder_replies)
    folder = store.write_version(lookup, path or lookup_path(spark, root))
    return spark.read.parquet(folder)


def upsert_lookup(points: DataFrame, replies: DataFrame, stored: DataFrame | None,
                  path: str) -> DataFrame:
    """Bring the stored lookup at ``path`` up to date with ``points``.

    Points whose id and exact coordinates are unchanged keep their stored
    department; only new or moved points are resolved.  The merged lookup
    is committed as a new version, so a stopped run leaves the previous
    version current and a restart redoes only uncommitted work.  When no
    point is new, moved or gone, the stored lookup is returned as it is.
    """
    spark = points.sparkSession
    work_dir(spark)
    current = points.select("meeting_point_id", *geo.COORDS)
    if stored is None:
        merged = geo.build_department_lookup(current, replies)
    else:
        cond = ((current["meeting_point_id"] == stored["meeting_point_id"])
                & current["mp_latitude"].eqNullSafe(stored["mp_latitude"])
                & current["mp_longitude"].eqNullSafe(stored["mp_longitude"]))
        kept = stored.alias("s").join(current.alias("c"), cond, "left_semi").select(
            "meeting_point_id", *geo.COORDS, "department")
        changed = current.join(stored, cond, "left_anti")
        changed = changed.checkpoint()
        if changed.isEmpty() and kept.count() == stored.count():
            return stored
        asked = geo.replies_at(replies, changed)
        merged = kept.unionByName(geo.build_department_lookup(changed, asked))
    folder = store.write_version(merged, path)
    return spark.read.parquet(folder)


def upsert_department_lookup(spark: SparkSession, root: str, path: str | None = None
                             ) -> DataFrame:
    """Update the stored lookup from the current meeting points and replies."""
    ds = Dataset(spark, root)
    path = path or lookup_path(spark, root)
    return upsert_lookup(ds.meeting_points, ds.geocoder_replies,
                         store.read_current(spark, path), path)


GEOCODER_URL_SETTING = "lessonscope.geocoder.url"


def geocode_points_live(spark: SparkSession, root: str, url_template: str | None = None,
                        headers: dict[str, str] | None = None,
                        num_partitions: int | None = None) -> DataFrame:
    """Every meeting point's department from a live reverse-geocoding service.

    The service is named by ``url_template`` (with ``{query}`` for the
    ``<lat>+<lon>`` text) or by the session setting
    ``lessonscope.geocoder.url``.  Each distinct usable coordinate pair is
    asked once, from the executors, with one client per partition; points
    share their pair's answer and unusable coordinates give ''.  Store the
    result (for example with :func:`lessonscope.sources.store.write_version`)
    before reusing it, since a recomputation asks again.
    """
    url = url_template or spark.conf.get(GEOCODER_URL_SETTING, None)
    if not url:
        raise ValueError(f"name the geocoding service with url_template or {GEOCODER_URL_SETTING}")
    points = Dataset(spark, root).meeting_points.select("meeting_point_id", *geo.COORDS)
    answers = geo.resolve_with_service(points, geo.http_resolver(url, headers), num_partitions)
    return geo.label_points(points, answers.select(*geo.COORDS, "department"))

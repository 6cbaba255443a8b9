"""Departments from reverse geocoding, by exact coordinates.

A point's department comes from the geocoder's reply for its exact
(latitude, longitude).  Replies are logged in a table; when a coordinate
pair was asked more than once the latest reply (by ``fetched_at``, then
``reply_id``) counts.  Each distinct coordinate pair is resolved once and
shared by every point and lesson at it.  Missing replies and NULL or NaN
coordinates give the empty text, never NULL.

A live service can stand in for the logged table: :func:`resolve_with_service`
asks a caller-supplied resolver once per distinct coordinate pair from inside
the executors, one resolver per partition.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lessonscope.functions.replies import department_from_reply
from lessonscope.operators.joins import join_small

COORDS = ["mp_latitude", "mp_longitude"]


def usable_coordinates(lat: str = "mp_latitude", lon: str = "mp_longitude"):
    return (F.col(lat).isNotNull() & F.col(lon).isNotNull()
            & ~F.isnan(F.col(lat)) & ~F.isnan(F.col(lon)))


def coordinate_departments(replies: DataFrame) -> DataFrame:
    """(mp_latitude, mp_longitude, department) from the latest reply per pair.

    Replies are reduced to their two-character department before the
    shuffle, so reply bodies never cross the network; the latest-reply pick
    is a partial aggregate, so an often-asked pair costs one row per task.
    """
    parsed = replies.select(*COORDS, "fetched_at", "reply_id",
                            department_from_reply("status", "body").alias("department"))
    return (parsed.groupBy(*COORDS)
            .agg(F.max_by("department", F.struct("fetched_at", "reply_id")).alias("department")))


def label_points(points: DataFrame, coord_departments: DataFrame,
                 lat: str = "mp_latitude", lon: str = "mp_longitude") -> DataFrame:
    """Every point row with its geocoded ``department`` ('' when unresolved)."""
    keyed = coord_departments.withColumnsRenamed({"mp_latitude": "_lat", "mp_longitude": "_lon"})
    cond = (F.col(lat) == F.col("_lat")) & (F.col(lon) == F.col("_lon"))
    joined = join_small(points, keyed, cond, "left")
    department = F.when(usable_coordinates(lat, lon), F.coalesce(F.col("department"), F.lit("")))
    return joined.select(*points.columns, F.coalesce(department, F.lit("")).alias("department"))


def replies_at(replies: DataFrame, points: DataFrame) -> DataFrame:
    """The replies to the points' coordinates, so that only these are parsed."""
    return replies.join(points.select(*COORDS).distinct(), COORDS, "left_semi")


def build_department_lookup(points: DataFrame, replies: DataFrame) -> DataFrame:
    """(meeting_point_id, mp_latitude, mp_longitude, department) for every point."""
    return label_points(points.select("meeting_point_id", *COORDS),
                        coordinate_departments(replies))


def reverse_geocode(lessons: DataFrame, points: DataFrame, replies: DataFrame) -> DataFrame:
    """Each lesson at a known meeting point with its point's geocoded department."""
    lookup = build_department_lookup(points, replies).select("meeting_point_id", "department")
    return join_small(lessons.select("lesson_id", "meeting_point_id"), lookup,
                      "meeting_point_id").select("lesson_id", "meeting_point_id", "department")


@F.pandas_udf(StringType())
def coordinate_text(values: pd.Series) -> pd.Series:
    """Shortest plain decimal that reads back as the same double.

    At least one digit follows the point (``0.0``); NaN reads ``nan``.
    NULLs arrive as NaN and are masked by the caller.  This is an Arrow-
    batched Python helper because the JVM's double printing (on Java 17) is
    not always the shortest form and switches to exponents below 1e-3.
    :func:`short_text` does without it for ordinary coordinates.
    """
    return pd.Series([np.format_float_positional(v, unique=True, trim="0")
                      for v in values.to_numpy(dtype=float)], dtype=object)


def short_text(value: Column) -> Column:
    """The same text by built-in functions; NULL for a value of more than seven decimals.

    A decimal of at most seven places that reads back as the value is its
    shortest form, once zeros at its end are gone.
    """
    places = value.try_cast("decimal(17,7)")
    text = F.regexp_replace(places.cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return F.when(F.isnan(value), F.lit("nan")).when(places.cast("double") == value, text)


def geocode_query_text(points: DataFrame, lat: str = "mp_latitude",
                       lon: str = "mp_longitude") -> DataFrame:
    """The geocoder's query text ``<lat>+<lon>`` for each point.

    Only points with an unusually long coordinate are sent to Python.
    """
    short = F.concat(short_text(F.col(lat)), F.lit("+"), short_text(F.col(lon)))
    written = short.isNotNull() | F.col(lat).isNull() | F.col(lon).isNull()
    long = F.concat(coordinate_text(F.col(lat)), F.lit("+"), coordinate_text(F.col(lon)))
    return (points.where(written).select("meeting_point_id", short.alias("query_text"))
            .unionByName(points.where(~written).select("meeting_point_id", long.alias("query_text"))))


Resolver = Callable[[float, float], tuple[int, str | None]]


def resolve_with_service(points: DataFrame, resolver_factory: Callable[[], Resolver],
                         num_partitions: int | None = None,
                         lat: str = "mp_latitude", lon: str = "mp_longitude") -> DataFrame:
    """Ask a live reverse geocoder once per distinct usable coordinate pair.

    ``resolver_factory`` runs once per partition on the executors and returns
    a function ``(lat, lon) -> (status, body)``.  Output has the same shape
    as the logged replies minus ids and times, plus the parsed department.
    Calls are not retried here; resolvers must be idempotent, since a retried
    task asks again.
    """
    coords = points.filter(usable_coordinates(lat, lon)).select(
        F.col(lat).alias("mp_latitude"), F.col(lon).alias("mp_longitude")).distinct()
    if num_partitions:
        coords = coords.repartition(num_partitions)

    def ask(batches):
        resolve = resolver_factory()
        for pdf in batches:
            answers = [resolve(a, b) for a, b in zip(pdf["mp_latitude"], pdf["mp_longitude"])]
            yield pd.DataFrame({
                "mp_latitude": pdf["mp_latitude"], "mp_longitude": pdf["mp_longitude"],
                "status": pd.Series([int(s) for s, _ in answers], dtype="int32"),
                "body": pd.Series([b for _, b in answers], dtype=object)})

    replies = coords.mapInPandas(ask, "mp_latitude double, mp_longitude double, "
                                      "status int, body string")
    return replies.withColumn("department", department_from_reply("status", "body"))


def coordinate_query(lat: float, lon: float) -> str:
    """The service's query text for one pair: ``<lat>+<lon>``, shortest decimals."""
    return "+".join(np.format_float_positional(v, unique=True, trim="0") for v in (lat, lon))


def http_resolver(url_template: str, headers: dict[str, str] | None = None,
                  timeout: float = 10.0) -> Callable[[], Resolver]:
    """A resolver factory for a reverse-geocoding web service.

    ``url_template`` holds ``{query}``, replaced by the URL-quoted query text;
    credentials, if the service needs them, belong in the template or the
    headers the caller passes.  An HTTP error status is returned with its
    body, as the logged replies are; a failed connection raises and fails
    the task.
    """
    def factory() -> Resolver:
        import urllib.error
        import urllib.parse
        import urllib.request

        def resolve(lat: float, lon: float) -> tuple[int, str | None]:
            query = urllib.parse.quote(coordinate_query(lat, lon), safe="+")
            request = urllib.request.Request(url_template.format(query=query),
                                             headers=headers or {})
            try:
                with urllib.request.urlopen(request, timeout=timeout) as reply:
                    return getattr(reply, "status", None) or 200, reply.read().decode("utf-8")
            except urllib.error.HTTPError as failed:
                return failed.code, failed.read().decode("utf-8", "replace")
        return resolve
    return factory

"""Row predicates: liveness, closed time ranges and strict box containment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(created: ColumnOrName, deleted: ColumnOrName) -> Column:
    """A soft-deleted record is live when it was created and not deleted."""
    return _col(created).isNotNull() & _col(deleted).isNull()


def timestamp_literal(value: str | dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal; a bare date means midnight of that day."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value.strip()
        if len(text) == 10:
            text += " 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def in_closed_range(c: ColumnOrName, start, end) -> Column:
    """``start <= c <= end`` with typed bounds; NULL never qualifies."""
    col = _col(c)
    return (col >= timestamp_literal(start)) & (col <= timestamp_literal(end))


def strictly_inside(lat: ColumnOrName, lon: ColumnOrName, north: ColumnOrName,
                    south: ColumnOrName, east: ColumnOrName, west: ColumnOrName) -> Column:
    """Strict containment in a bounding box: a point on an edge is outside.

    NULL coordinates give NULL (treated as false by filters) and NaN
    compares false with every bound, so neither matches a box.
    """
    lat, lon = _col(lat), _col(lon)
    return ((lat > _col(south)) & (lat < _col(north))
            & (lon > _col(west)) & (lon < _col(east))
            & ~F.isnan(lat) & ~F.isnan(lon))

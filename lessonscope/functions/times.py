"""Times without zone as numbers, the same in every session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(time: str) -> Column:
    """A time without zone as the instant that a clock in UTC shows it, in any session."""
    second = (F.unix_date(F.to_date(time)).cast("bigint") * 86_400 + F.hour(time) * 3600 + F.minute(time) * 60)
    return F.timestamp_micros(second * 1_000_000 + (F.extract(F.lit("SECOND"), F.col(time)) * 1_000_000)
                              .cast("bigint"))


def hours_between(start: str, end: str) -> Column:
    """Hours from ``start`` to ``end`` by the wall clock, with fractions."""
    return (F.unix_micros(wall_clock(end)) - F.unix_micros(wall_clock(start))) / F.lit(3_600_000_000)

"""Validation of typed report requests: partnership types and a time range.

Requests arrive as text typed at a console.  The types are separated by
single spaces; the range ends are ``year-month-day hour:minute:second``
with one- or two-digit fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lessonscope.functions.predicates import ColumnOrName, _col

# A 4-digit year, 1-2 digit month and day, white space, 1-2 digit
# hour, minute and second, and nothing else.
REQUEST_TIME_PATTERN = (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?U)\s+"
                        r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z")


def split_types(text: ColumnOrName) -> Column:
    """Split on every single space; empty tokens between spaces are kept."""
    return F.split(_col(text), " ", -1)


def parse_request_time(text: ColumnOrName) -> Column:
    """Parse request text to ``timestamp_ntz``; NULL unless it is a real time."""
    text = _col(text)
    fields = [F.regexp_extract(text, REQUEST_TIME_PATTERN, i).cast("int") for i in range(1, 7)]
    year, month, day, hour, minute, second = fields
    well_formed = text.rlike(REQUEST_TIME_PATTERN)
    in_range = (year >= 1) & (hour <= 23) & (minute <= 59) & (second <= 59)
    stamp = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    # try_make_timestamp_ntz rejects impossible dates such as 30 February.
    return F.when(well_formed & in_range, stamp)


def parse_request_date(text: ColumnOrName) -> Column:
    """Calendar date of request text, NULL unless it is a real time."""
    return F.to_date(parse_request_time(text))


def valid_date_range(start_text: ColumnOrName, end_text: ColumnOrName) -> Column:
    """Both ends parse and the start date is not after the end date.

    Times of day are ignored, so a same-day range with reversed times is
    valid.  Never NULL.
    """
    ok = parse_request_date(start_text) <= parse_request_date(end_text)
    return F.coalesce(ok, F.lit(False))

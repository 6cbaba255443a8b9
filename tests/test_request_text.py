"""Request text parsing against a plain-Python statement of the same rule,
over generated texts near the valid form."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lessonscope.functions.requests import parse_request_time, split_types

# ASCII digits; white space in the Unicode sense (the ASCII separators 0x1C-0x1F
# are not white space).
_FORM = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[^\S\x1c-\x1f]+"
                   r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})")


def expected_time(text: str):
    """A 4-digit year, 1-2 digit fields, white space between date and time,
    a real date and time, nothing else."""
    m = _FORM.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups())
    if y < 1 or h > 23 or mi > 59 or s > 59:
        return None
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def _field(max_digits):
    return st.integers(0, 10 ** max_digits - 1).map(str) | st.sampled_from(["", "x", "007"])


texts = st.builds(
    lambda y, mo, d, sep, h, mi, s, pre, post: f"{pre}{y}-{mo}-{d}{sep}{h}:{mi}:{s}{post}",
    st.sampled_from(["2020", "1999", "0000", "20201", "202"]),
    _field(2), _field(2),
    st.sampled_from([" ", "  ", "\t", "T", "", " \t ", "\u2003", "\xa0", "\x1c"]),
    _field(2), _field(2), _field(2),
    st.sampled_from(["", "", " "]), st.sampled_from(["", "", " ", "Z"]),
) | st.text(max_size=25)


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_parse_matches_the_rule(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    got = {r.i: r.p for r in df.select("i", parse_request_time("t").alias("p")).collect()}
    assert got == {i: expected_time(t) for i, t in enumerate(batch)}


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" ab\tC,", max_size=12), min_size=1, max_size=20))
def test_split_matches_python(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    got = {r.i: r.s for r in df.select("i", split_types("t").alias("s")).collect()}
    assert got == {i: t.split(" ") for i, t in enumerate(batch)}


def test_line_breaks_after_a_time_are_rejected(spark):
    texts = [("2020-05-01 00:00:00\n",), ("2020-05-01 00:00:00\r\n",), ("2020-05-01 00:00:00",)]
    rows = spark.createDataFrame(texts, "t string").select(parse_request_time("t").isNotNull()).collect()
    assert [r[0] for r in rows] == [False, False, True]

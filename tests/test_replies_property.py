"""Reply parsing agrees with DuckDB's strict JSON reading on generated bodies:
well-formed replies, cut-off and padded ones, and odd postcode values."""

import json

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lessonscope.functions.replies import department_from_reply, postcode_from_reply
from lessonscope.plans.sql_parts import REPLY_DEPARTMENT

postcode = st.one_of(st.text("0123456789F-AB", max_size=7), st.text("0123456789", min_size=5,
                                                                   max_size=5),
                     st.integers(0, 99999), st.none(),
                     st.booleans(), st.just({"code": "75"}))
result = st.one_of(st.fixed_dictionaries({"components": st.fixed_dictionaries(
    {}, optional={"postcode": postcode, "town": st.text(max_size=5)})}), st.just({}))
reply = st.fixed_dictionaries({"results": st.lists(result, max_size=3)},
                              optional={"status": st.just({"code": 200})})


@st.composite
def bodies(draw):
    text = json.dumps(draw(reply), ensure_ascii=draw(st.booleans()))
    damage = draw(st.sampled_from(["none", "none", "cut", "pad", "pad", "space"]))
    if damage == "cut":
        text = text[: draw(st.integers(0, max(len(text) - 1, 0)))]
    elif damage == "pad":
        text += draw(st.sampled_from([" x", "}", ",", "]", " {}", ", {}", " }"]))
    elif damage == "space":
        text += " \n"
    return text


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([200, 200, 404]), st.one_of(bodies(), st.none())),
                min_size=1, max_size=20))
def test_postcode_and_department_match_duckdb(spark, replies):
    rows = [(i, status, body) for i, (status, body) in enumerate(replies)]
    df = spark.createDataFrame(rows, "i int, status int, body string")
    got = {r.i: (r.p, r.d) for r in df.select(
        "i", postcode_from_reply("status", "body").alias("p"),
        department_from_reply("status", "body").alias("d")).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE r (i INTEGER, status INTEGER, body VARCHAR)")
    con.executemany("INSERT INTO r VALUES (?, ?, ?)", rows)
    expected = dict((i, (p, d)) for i, p, d in con.execute(f"""
        SELECT i,
               CASE WHEN status = 200 AND json_valid(body)
                     AND json_type(json_extract(CASE WHEN json_valid(body) THEN body END,
                                                '$.results[0].components.postcode')) = 'VARCHAR'
                    THEN json_extract_string(CASE WHEN json_valid(body) THEN body END,
                                             '$.results[0].components.postcode') END,
               {REPLY_DEPARTMENT}
        FROM r""").fetchall())
    assert got == expected


def _digits(text: str) -> str:
    mantissa = text.lower().split("e")[0].replace("-", "").replace(".", "")
    return mantissa.strip("0") or "0"


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.floats(-180, 180, allow_nan=False), st.floats(-90, 90)),
                min_size=1, max_size=30))
def test_query_text_is_shortest_and_reads_back(spark, pairs):
    from lessonscope.operators.geocoding import geocode_query_text
    rows = [(i, lat, lon) for i, (lat, lon) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "meeting_point_id bigint, mp_latitude double, "
                                     "mp_longitude double")
    got = dict(geocode_query_text(df).collect())
    for i, lat, lon in rows:
        lat_text, lon_text = got[i].split("+")
        for text, value in ((lat_text, lat), (lon_text, lon)):
            if value != value:
                assert text == "nan"
                continue
            assert "e" not in text and "." in text and float(text) == value
            assert _digits(text) == _digits(repr(value))


def test_repeated_keys_and_near_json(spark):
    good = '{"results":[{"components":{"postcode":"75001"}}]'
    bodies = {good + ',"a":1,"a":2}': "75001", good + "}": "75001", good + "},0]": None, good + "} ": "75001",
              good + ",'a':1}": None, good + ',"a":NaN}': None, "0," + good + "}": None}
    df = spark.createDataFrame([(b, p) for b, p in bodies.items()], "body string, expected string")
    for row in df.withColumn("found", postcode_from_reply(F.lit(200), "body")).collect():
        assert row.found == row.expected, row.body

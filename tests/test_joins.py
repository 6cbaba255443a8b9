"""A side is shipped whole only when both its rows and its bytes are few."""

from pyspark.sql import functions as F

from lessonscope.operators import joins


def test_wide_rows_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTE_LIMIT", 10_000)
    narrow = spark.range(100)
    assert joins.measured(narrow)[1]
    assert not joins.measured(narrow, 99)[1]
    assert not joins.measured(narrow.withColumn("text", F.repeat(F.lit("é"), 100)))[1]
    assert not joins.measured(narrow.withColumn("list", F.sequence(F.lit(1000), F.lit(1050))))[1]
    assert joins.measured(narrow.where("id < 0"))[1]

"""Greedy set cover, with many choices made at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonscope.session import work_dir


def greedy_cover(pairs: DataFrame, group: str, item: str, out: str) -> DataFrame:
    """The groups that a greedy choice takes to cover all items, and how many each added.

    ``pairs`` names each item of a group once.  The greedy choice always takes the
    group with the most items not yet covered, then the smaller one.  A group's count
    only falls when another takes one of its items, so a group that comes first among
    all groups sharing an open item with it will be taken with the count that it has.
    All such groups are taken in one round, which gives the same result as taking
    them one after another.
    """
    work_dir(pairs.sparkSession)
    open_pairs = pairs.select(group, item).checkpoint()
    chosen = []
    while not open_pairs.isEmpty():
        counts = open_pairs.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias(out))
        rank = F.struct(F.col(out), (-F.col(group)).alias("_order"))
        ranked = open_pairs.join(counts, F.col(group) == F.col("_group")).select(group, item, out, rank.alias("_rank"))
        first = ranked.groupBy(F.col(item).alias("_item")).agg(F.max("_rank").alias("_first"))
        taken = (ranked.join(first, F.col(item) == F.col("_item"))
                 .groupBy(group, out).agg(F.min(F.col("_rank") == F.col("_first")).alias("_leads"))
                 .where("_leads").select(group, out).checkpoint())
        chosen.append(taken)
        covered = open_pairs.join(taken, group, "left_semi").select(item)
        open_pairs = open_pairs.join(covered, item, "left_anti").checkpoint()
    return reduce(DataFrame.unionByName, chosen) if chosen else open_pairs.select(
        group, F.lit(0).cast("bigint").alias(out))

"""For each group, the others with much the same items.

Groups with equal items are treated as one set.  Sets that may be similar are found
in two ways: small ones by their rarest items, of which similar sets must share
one, larger ones by MinHash signatures, of which similar sets probably share a band.
The similarity of every pair found is then computed from the items themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonscope.session import work_dir

# Sets of more items have signatures.  A very common item is the smallest by hash in
# at most one in nine of them, and in one in 729 for a whole band.
SMALL = 8
# Two sets that share half of their items agree on one of the bands with a
# probability of 98 %, more similar ones with more.
BANDS, ROWS = 30, 3


def _rounded_up(value: Column) -> Column:
    return F.ceil(value - 1e-9)


def _pairs_by_rare_items(items: DataFrame, threshold: float) -> DataFrame:
    """Pairs of small sets that share one of their rarest items.

    If the smaller of two similar sets has b items, they share at least a certain part
    of b, so that one of the other b items and one more is shared.
    """
    rarity = items.groupBy("item").agg(F.count(F.lit(1)).alias("sets"))
    rare_first = Window.partitionBy("set").orderBy("sets", "item")
    ranked = (items.where(F.col("size") <= SMALL / threshold).join(rarity, "item")
              .withColumn("place", F.row_number().over(rare_first)))
    size = F.col("size")
    smaller = ranked.where(F.col("place") <= size - _rounded_up(size * (2 * threshold / (1 + threshold))) + 1)
    larger = ranked.where(F.col("place") <= size - _rounded_up(size * threshold) + 1)
    return (smaller.select("item", F.col("set").alias("a"), F.col("size").alias("a_size"))
            .join(larger.select("item", F.col("set").alias("b"), F.col("size").alias("b_size")), "item")
            .where(F.struct("a_size", "a") < F.struct("b_size", "b")))


def _pairs_by_signature(items: DataFrame) -> DataFrame:
    """Pairs of larger sets whose MinHash signatures agree on a band."""
    least = [F.min(F.xxhash64(F.lit(n), F.col("item"))).alias(f"h{n}") for n in range(BANDS * ROWS)]
    signed = items.where(F.col("size") > SMALL).groupBy("set", "size").agg(*least)
    bands = F.array(*(F.xxhash64(F.lit(b), *(F.col(f"h{b * ROWS + r}") for r in range(ROWS))) for b in range(BANDS)))
    banded = signed.select("set", "size", F.explode(bands).alias("band"))
    return (banded.select("band", F.col("set").alias("a"), F.col("size").alias("a_size"))
            .join(banded.select("band", F.col("set").alias("b"), F.col("size").alias("b_size")), "band")
            .where(F.col("a") < F.col("b")))


def similar_groups(pairs: DataFrame, group: str, item: str, other: str, threshold: float = 0.5,
                   most: int = 5) -> DataFrame:
    """(group, other, similarity): up to ``most`` others that share the most items.

    Similarity is the number of shared items divided by that of all items of both; only
    others with at least ``threshold`` are listed.  ``pairs`` names each item of a group
    once.  A few similar groups may be missed, most of them just above the threshold.
    """
    work_dir(pairs.sparkSession)
    pairs = pairs.select(F.col(group).alias("group"), F.col(item).alias("item")).checkpoint()
    digest = pairs.groupBy("group").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("item")).alias("digest"),
        F.bit_xor(F.xxhash64(F.lit(0), "item")).alias("digest_more"))
    equal = ["size", "digest", "digest_more"]
    # A set is named after its smallest group; more than ``most`` equal groups need no others.
    named = digest.groupBy(*equal).agg(F.min("group").alias("set"))
    members = digest.join(named, equal).select("group", "set", "size").checkpoint()
    first = Window.partitionBy("set").orderBy("group")
    stand_ins = (members.withColumn("place", F.row_number().over(first)).where(F.col("place") <= most + 1)
                 .select(F.col("set").alias("of"), F.col("group").alias(other)))
    items = (pairs.join(members.where(F.col("group") == F.col("set")).select("set", "size"),
                        F.col("group") == F.col("set")).select("set", "size", "item").checkpoint())

    near = F.col("a_size").between(F.col("b_size") * threshold, F.col("b_size") / threshold)
    candidates = (_pairs_by_rare_items(items, threshold).drop("item")
                  .unionByName(_pairs_by_signature(items).drop("band")).where(near)
                  .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                                      (F.col("a_size") + F.col("b_size")).alias("sizes")).distinct())
    shared = (candidates.join(items.select(F.col("set").alias("a"), "item"), "a")
              .join(items.select(F.col("set").alias("b"), "item"), ["b", "item"])
              .groupBy("a", "b", "sizes").agg(F.count(F.lit(1)).alias("shared")))
    similarity = F.col("shared") / (F.col("sizes") - F.col("shared"))
    linked = (shared.select("a", "b", similarity.alias("similarity"))
              .where(F.col("similarity") >= threshold).checkpoint())
    sets = (linked.unionByName(linked.select(F.col("b").alias("a"), F.col("a").alias("b"), "similarity"))
            .unionByName(named.select(F.col("set").alias("a"), F.col("set").alias("b"),
                                      F.lit(1.0).alias("similarity"))))

    closest = Window.partitionBy("a").orderBy(F.desc("similarity"), other)
    best = (sets.join(stand_ins, F.col("b") == F.col("of"))
            .withColumn("place", F.row_number().over(closest)).where(F.col("place") <= most + 1)
            .groupBy(F.col("a").alias("set"))
            .agg(F.array_sort(F.collect_list(F.struct("place", other, "similarity"))).alias("best")))
    others = F.slice(F.filter("best", lambda b: b[other] != F.col("group")), 1, most)
    return (members.join(best, "set").select(F.col("group").alias(group), F.explode(others).alias("_"))
            .select(group, f"_.{other}", "_.similarity"))

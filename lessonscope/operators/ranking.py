"""Counting, top-k and per-group ranking.

Per-group ranks are computed two ways.  When only the first ``n`` rows of
each group matter, a filtered ``row_number`` lets Spark cut every group to
``n`` rows on the map side before the shuffle, so a hot group never lands
whole in one task.  When every row needs its rank, rows are range
partitioned on (group, order) so a hot group spreads over many tasks, and
each task's numbering is shifted by the counts of earlier tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonscope.operators.joins import join_small
from lessonscope.session import work_dir


def count_per(df: DataFrame, keys, weight: str | None = None,
              out: str = "number_lessons") -> DataFrame:
    """Rows (or summed ``weight``) per key; NULL keys form one group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(*keys).agg(measure.cast("bigint").alias(out))


def top_k(counts: DataFrame, key: str, count_col: str = "number_lessons",
          k: int = 5) -> DataFrame:
    """The ``k`` highest counts; ties go to the smaller key, NULL key last."""
    return counts.orderBy(F.desc(count_col), F.asc_nulls_last(key)).limit(k)


def nth_per_group(df: DataFrame, key: str, order: list[str], n: int,
                  rank_col: str = "_rank") -> DataFrame:
    """The ``n``-th row of each non-NULL group in ``order`` (no row if fewer)."""
    window = Window.partitionBy(key).orderBy(*order)
    return (df.filter(F.col(key).isNotNull())
            .withColumn(rank_col, F.row_number().over(window))
            .filter(F.col(rank_col) == n).drop(rank_col))


def first_per_group(df: DataFrame, key: str, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows of each group in ``order``."""
    window = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(window)).filter(F.col("_rank") <= n).drop("_rank")


def number_within_groups(df: DataFrame, key: str, order: list[str], out: str,
                         num_partitions: int | None = None) -> DataFrame:
    """Number every row of each group 1, 2, ... in ``order``.

    Rows equal in key and order take consecutive numbers in any order.  No
    group is gathered into a single task: a range shuffle on (key, order)
    splits large groups across partitions, and the per-partition counts
    (at most partitions x groups rows) give each partition its offset.
    """
    spark = df.sparkSession
    work_dir(spark)  # makes sure a checkpoint folder is set
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = df.columns
    ordered = (df.repartitionByRange(parts, key, *order)
               .sortWithinPartitions(key, *order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()))
    # Freeze partition assignment and positions; both uses below read it.
    ordered = ordered.checkpoint(eager=True)
    stats = ordered.groupBy("_part", key).agg(F.min("_pos").alias("_first"),
                                              F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    offsets = offsets.select(F.col("_part").alias("_opart"), F.col(key).alias("_okey"),
                             "_first", "_before")
    # A NULL key is a group too, hence the null-safe match.
    same = (F.col("_part") == F.col("_opart")) & F.col(key).eqNullSafe(F.col("_okey"))
    numbered = join_small(ordered, offsets, same)
    rank = (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast("int")
    return numbered.select(*columns, rank.alias(out))

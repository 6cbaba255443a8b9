"""Events of a key in order of time, with busy keys spread over several tasks.

A window over a key's whole history would put a busy key into one task.  Here
the time of such a key is cut into slices of about equally many events, numbered
in order.  Windows run within a slice, and what a slice must know of earlier
ones is carried over from a summary of one row for each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from lessonscope.operators.joins import join_small, measured

# Events of a key that one task puts in order, and the most slices of one key.
SLICE_ROWS = 500_000
MOST_SLICES = 10_000
# Rows of all keys that a task puts in order, on average.
TASK_ROWS = 500_000


def spread(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """The rows partitioned by the keys, among more tasks than usual if there are too many for those.

    A task that sorts needs memory for each of its rows, so the number of tasks has to
    grow with ``count``, the number of rows.
    """
    tasks = -(-count // TASK_ROWS)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys) if tasks > usual else rows.repartition(*keys)


def _same(keys: Sequence[str]) -> Column:
    """Null-safe match of the keys with their copies named ``_<key>``."""
    return reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])


def _renamed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumnsRenamed({k: f"_{k}" for k in keys})


def with_slices(events: DataFrame, keys: Sequence[str], time: str,
                rows: int | None = None) -> tuple[DataFrame, bool]:
    """The events with ``slice`` and ``home``, and whether any key is busy.

    ``slice`` is 0, or the number of the slice of a busy key's time, from 1.  Events of one
    key at the same time are in the same slice.  At most one in ``rows`` events can
    be the first of a slice, which bounds what is broadcast.  The rows are partitioned
    by ``home``, a hash of key and slice.
    """
    rows = SLICE_ROWS if rows is None else rows
    seen = Observation()
    busy, _ = measured(events.groupBy(*keys).agg(F.count(F.lit(1)).alias("_events"))
                       .observe(seen, F.sum("_events").alias("all")).where(F.col("_events") > rows))
    count = seen.get["all"] or 0
    most = busy.agg(F.max("_events")).first()[0]
    if most is None:
        return spread(events.withColumns({"slice": F.lit(0), "home": F.xxhash64(*keys)}), count, "home"), False
    pieces = min(-(-most // rows), MOST_SLICES)
    busy = _renamed(busy, keys)
    cuts = (join_small(events, busy, _same(keys)).groupBy(*keys)
            .agg(F.percentile_approx(time, [n / pieces for n in range(1, pieces)], 10 * pieces).alias("_cuts"),
                 F.first("_events").alias("_events")))
    # A less busy key takes every n-th cut only.
    step = F.greatest(F.floor(F.lit(pieces * rows) / F.col("_events")), F.lit(1))
    cuts = _renamed(cuts.select(*keys, F.array_distinct(
        F.filter("_cuts", lambda _, n: (n + 1) % step == 0)).alias("_cuts")), keys)
    earlier = F.size(F.filter("_cuts", lambda cut: cut < F.col(time)))
    sliced = join_small(events, cuts, _same(keys), "left").select(
        *events.columns, F.when(F.col("_cuts").isNull(), 0).otherwise(earlier + 1).alias("slice"))
    return spread(sliced.withColumn("home", F.xxhash64(*keys, "slice")), count, "home"), True


def _with_carried(sliced: DataFrame, keys: Sequence[str], summary: Column,
                  combined: Callable[[str], Column]) -> DataFrame:
    """The rows with ``carried``: the combined summaries of the key's earlier slices."""
    before = (Window.partitionBy(*keys).orderBy("slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    slices = sliced.where("slice > 0").groupBy(*keys, "slice").agg(summary.alias("_summary"))
    carried = (slices.select(*keys, "slice", combined("_summary").over(before).alias("carried"))
               .where("slice > 1"))
    return join_small(sliced, _renamed(carried, [*keys, "slice"]), _same([*keys, "slice"]), "left").select(
        *sliced.columns, "carried")


def running_totals(changes: DataFrame, keys: Sequence[str], time: str, change: str, out: str) -> DataFrame:
    """Each key's total after every change; ``changes`` has one row per key and time."""
    sliced, busy = with_slices(changes, keys, time)
    total = F.sum(change).over(Window.partitionBy("home", *keys, "slice").orderBy(time))
    if busy:
        sliced = _with_carried(sliced, keys, F.sum(change), F.sum)
        total = total + F.coalesce("carried", F.lit(0))
    return sliced.select(*changes.columns, total.alias(out))


def last_known(events: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Every event with the latest non-null ``value`` of its key, its own included.

    ``order`` starts with the time; what follows decides between equal times.  The
    rows are partitioned by ``home``, which events of one key and time share.
    """
    sliced, busy = with_slices(events, keys, order[0])
    latest = F.last(value, ignorenulls=True).over(
        Window.partitionBy("home", *keys, "slice").orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    if busy:
        newest = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
        sliced = _with_carried(sliced, keys, newest, lambda s: F.last(s, ignorenulls=True))
        latest = F.coalesce(latest, "carried")
    return sliced.withColumn(value, latest).select(*events.columns, "home")

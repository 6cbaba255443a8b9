"""Approximate aggregates that merge across tasks.

Distinct counts use mergeable HyperLogLog sketches, built with a map-side
combine: one for each label where the labels can be sent to every task, else one
for each meeting point, unioned per label afterwards.  Heavy hitters
are found from partial counts with the threshold taken as a scalar
subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonscope.operators.joins import measured

# log2 of the HyperLogLog bucket count: about 0.8% relative standard error.
HLL_LG_K = 14


def distinct_per_label(rows: DataFrame, key: str, item: str, labels: DataFrame,
                       label_col: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """(label, approximate distinct ``item`` count).

    ``labels`` maps ``key`` to ``label_col``; a key listed under several
    labels counts toward each.  The set of labels is exact.
    """
    labels, fits = measured(labels.select(key, label_col).distinct())
    if fits:
        labelled, sketch = rows.join(F.broadcast(labels), key), F.hll_sketch_agg(item, lg_k)
    else:
        sketches = rows.groupBy(key).agg(F.hll_sketch_agg(item, lg_k).alias("_sketch"))
        labelled, sketch = sketches.join(labels, key), F.hll_union_agg("_sketch", True)
    return (labelled.groupBy(label_col).agg(F.hll_sketch_estimate(sketch).alias("_estimate"))
            .select(label_col, F.col("_estimate").cast("double").alias("distinct_estimate")))


def heavy_hitters(rows: DataFrame, key: str, share: float, out: str,
                  weight: str | None = None) -> DataFrame:
    """Keys holding at least ``share`` of all rows (or of summed ``weight``).

    Counts are exact (partial aggregation keeps the shuffle at one row per
    key and task), which is within any approximation bound asked for; the
    total sums these counts, those of the NULL key included.
    """
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = rows.groupBy(key).agg(measure.alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    known = counts.filter(F.col(key).isNotNull())
    return known.filter(F.col("_n") >= F.lit(share) * total).select(
        key, F.col("_n").cast("double").alias(out))

"""Join helpers that broadcast a side only after measuring it.

The side that may be small is first computed once and stored with
``checkpoint`` in the shared checkpoint folder; its row count and size then
decide the strategy.  Within both limits it is broadcast, so the large
side is joined where it lies, without a shuffle.  Over a limit the join
stays a shuffle join, where adaptive execution splits skewed partitions of
hot keys.  Either way the side is computed once and the join reads the
stored copy, which also cuts its lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from lessonscope.session import work_dir

# Largest side, in rows and in bytes, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 << 20


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: eight a column, and the length of texts and nested values."""
    size = F.lit(8 * len(df.columns))
    for field in df.schema:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            value = F.to_json(F.struct(value))
        elif not isinstance(field.dataType, (StringType, BinaryType)):
            continue
        size = size + F.coalesce(F.octet_length(value), F.lit(0))
    return size


def measured(small: DataFrame, limit: int | None = None) -> tuple[DataFrame, bool]:
    """The side computed once and stored, and whether it is small enough to ship whole.

    That is, it has at most ``limit`` rows (by default ``BROADCAST_ROW_LIMIT``)
    and ``BROADCAST_BYTE_LIMIT`` bytes.  Both are counted while the rows are
    stored, in the same job.
    """
    limit = BROADCAST_ROW_LIMIT if limit is None else limit
    work_dir(small.sparkSession)
    seen = Observation()
    stored = small.observe(seen, F.count(F.lit(1)).alias("rows"),
                           F.sum(row_bytes(small)).alias("bytes")).checkpoint(eager=True)
    found = seen.get
    return stored, found["rows"] <= limit and (found["bytes"] or 0) <= BROADCAST_BYTE_LIMIT


def broadcast_if_small(small: DataFrame, limit: int | None = None) -> DataFrame:
    """The stored side, marked for broadcast when its measured size allows."""
    stored, fits = measured(small, limit)
    return F.broadcast(stored) if fits else stored


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int | None = None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when measured small."""
    return big.join(broadcast_if_small(small, limit), on, how)

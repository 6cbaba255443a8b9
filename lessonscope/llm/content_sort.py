"""Exact duplicates by sorting the corpus on its normalised text.

Spark samples the texts for splitters, range-partitions them, sorts each
partition externally (spilling to disk), and a window over the sorted runs
compares every text in full with its neighbour.  A text so common that one
partition could not hold its copies is dealt into several runs, and only the
leaders of those runs are compared again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonscope.llm.tables import whole_text, with_row_keys
from lessonscope.session import work_dir

# Rows looked at to find very common texts, and how often one must turn up
# there to be dealt into several runs (one for each PER_RUN sightings).  At
# most SAMPLE_ROWS / COMMON_AT texts can qualify, which bounds what is broadcast.
SAMPLE_ROWS = 20_000
COMMON_AT = 20
PER_RUN = 10
# Characters of a text in the splitters between sorted partitions.
HEAD = 32


def without_space(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and return."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     sample_rows: int = SAMPLE_ROWS, common_at: int = COMMON_AT,
                     row_column: str | None = None) -> DataFrame:
    """Which document of each group of equal texts stays.

    Texts are equal when they are identical without white space.  The one with
    the most code points stays, then the smallest identifier (null last); of
    rows equal in both, one.  Returns one row per input row: ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text
    without white space), and ``row_key`` with the values of ``row_column``, if
    that is given.  Null texts count as empty, and all empty texts are
    equal.  An empty table gives an empty result; other columns are ignored.
    """
    work_dir(docs.sparkSession)
    text = whole_text(text_column)
    row_key = ["row_key"] if row_column else []
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"),
                       *(F.col(row_column).alias(k) for k in row_key))
    share = min(1.0, sample_rows / max(1, rows.count()))
    common = (rows.sample(share, seed=7)
              .groupBy(F.sha2(without_space(F.col("text")), 256).alias("text_sha256"))
              .count().where(F.col("count") >= common_at)
              .select("text_sha256", F.ceil(F.col("count") / PER_RUN).alias("runs"))
              .checkpoint())

    keyed = (rows.select("doc_id", *row_key, F.length("text").alias("points"),
                         without_space(F.col("text")).alias("body"))
             .withColumn("text_sha256", F.sha2("body", 256))
             .join(F.broadcast(common), "text_sha256", "left")
             .withColumn("run", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("runs")), F.lit(0))))
    # Splitters pass through the driver, so they hold a text's head and digest only.
    key = ["head", "text_sha256", "run"]
    keyed = keyed.withColumn("head", F.substring("body", 1, HEAD))
    run = Window.partitionBy(*key, "body")
    best_first = run.orderBy(F.desc("points"), F.asc_nulls_last("doc_id"))
    marked = (keyed.repartitionByRange(*key)
              .select("doc_id", *row_key, "points", "text_sha256", "run", "runs",
                      F.row_number().over(best_first).alias("place"),
                      F.first("doc_id").over(best_first).alias("leader"),
                      F.count(F.lit(1)).over(run).alias("size"))
              .checkpoint())

    leader = F.struct((-F.col("points")).alias("points"), F.col("doc_id").isNull().alias("missing"),
                      F.col("doc_id").alias("doc_id"), F.col("run").alias("run"))
    merged = (marked.where("runs is not null and place = 1").groupBy("text_sha256")
              .agg(F.min(leader).alias("best"), F.sum("size").alias("total")))
    in_best_run = F.col("best").isNull() | (F.col("best.run") == F.col("run"))
    return (marked.join(F.broadcast(merged), "text_sha256", "left")
            .select("doc_id",
                    F.when(F.col("best").isNull(), F.col("leader"))
                    .otherwise(F.col("best.doc_id")).alias("keep_id"),
                    F.coalesce("total", "size").alias("group_size"),
                    ((F.col("place") == 1) & in_best_run).alias("kept"),
                    "text_sha256", *row_key))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns.

    Exactly one row of each group stays, also where identifiers are null or repeated.
    """
    keyed, key = with_row_keys(docs)
    stays = exact_duplicates(keyed, row_column=key).where("kept").select(F.col("row_key").alias(key))
    return keyed.join(stays, key, "left_semi").select(*docs.columns)

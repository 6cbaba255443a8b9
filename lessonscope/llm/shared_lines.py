"""Removal of lines that many documents share: menus, licences, disclaimers.

Every line is reduced to the digest of its normalised text, documents are
counted for each digest, and the lines of digests in too many documents are
taken out.  Texts themselves only move once, to meet the positions that they lose.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonscope.llm.tables import whole_text
from lessonscope.operators.joins import join_small

WHITE_SPACE = " \t\n\x0b\x0c\r"
DIGEST = ["digest", "digest_more"]


def split_lines(text: Column) -> Column:
    """The lines of a text; an empty text is one empty line."""
    return F.split(text, "\n", -1)


def line_keys(text: Column) -> Column:
    """Every line without white space at its ends and with A-Z in lower case."""
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.transform(split_lines(lowered), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


def without_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines at the given positions, which count from 0.

    The lines are held in an array of one element, so that the text is split
    once and not for every line.
    """
    kept = F.array_except(F.sequence(F.lit(0), F.size(split_lines(text)) - 1), dropped)
    return F.get(F.transform(F.array(split_lines(text)), lambda lines: F.array_join(
        F.transform(kept, lambda at: F.get(lines, at)), "\n")), F.lit(0))


def drop_shared_lines(docs: DataFrame, min_documents: int = 2, min_chars: int = 10) -> DataFrame:
    """Every document without lines that earlier documents hold already.

    A line is shared when its key (see ``line_keys``) has at least ``min_chars``
    code points and occurs in at least ``min_documents`` documents.  All its
    lines go, except in the document with the smallest identifier.  Returns
    one row per input row: ``doc_id``, ``n_lines`` (before), ``n_dropped`` and
    ``kept``, the other lines joined by line feeds.

    Null texts count as empty.  Rows with the same identifier are one document,
    so they share no lines with each other; a null identifier is one too, and
    the largest.  An empty table gives an empty result; other columns are ignored.
    """
    # The text's digest tells rows with the same identifier apart.
    rows = docs.select("doc_id", whole_text().alias("text")).withColumn("row", F.xxhash64("text"))
    lines = (rows.select("doc_id", "row", F.posexplode(line_keys(F.col("text"))).alias("at", "key"))
             .where(F.length("key") >= min_chars)
             .select("doc_id", "row", "at", F.xxhash64("key").alias("digest"),
                     F.hash("key").alias("digest_more")))
    document = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("doc_id"))
    shared = (lines.select(*DIGEST, document.alias("document")).distinct()
              .groupBy(*DIGEST).agg(F.count(F.lit(1)).alias("documents"), F.min("document").alias("first"))
              .where(F.col("documents") >= min_documents).select(*DIGEST, "first"))
    dropped = (join_small(lines, shared, DIGEST)
               .where(~F.col("doc_id").eqNullSafe(F.col("first.doc_id")))
               .groupBy(F.col("doc_id").alias("from_id"), F.col("row").alias("from_row"))
               .agg(F.collect_set("at").alias("dropped")))
    same = F.col("doc_id").eqNullSafe(F.col("from_id")) & (F.col("row") == F.col("from_row"))
    lost = F.coalesce("dropped", F.array().cast("array<int>"))
    return join_small(rows, dropped, same, "left").select(
        "doc_id", F.size(split_lines(F.col("text"))).cast("bigint").alias("n_lines"),
        F.size(lost).cast("bigint").alias("n_dropped"),
        F.when(F.size(lost) == 0, F.col("text")).otherwise(without_lines(F.col("text"), lost)).alias("kept"))

"""The operators applied to the tables of a corpus folder.

Every job takes ``(spark, root)``, reads its table in full and returns one row
per document, page or conversation unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonscope.llm import (byte_pairs, char_models, content_sort, hamming_tries, katz,
                             leak_templates, page_wrappers, repeated_passages, shared_lines,
                             vector_codes, warc)
from lessonscope.llm.tables import corpus_table, remainder

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return hamming_tries.near_duplicates(corpus_table(spark, root, "documents"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which copy of each document stays when texts equal but for white space are merged."""
    return content_sort.exact_duplicates(corpus_table(spark, root, "documents"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    made = byte_pairs.encode(corpus_table(spark, root, "documents"), tokenizer_file(), decoded=True)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return made.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                       F.sha2(ids, 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from labelled documents outside a held-out fold."""
    docs = corpus_table(spark, root, "documents")
    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(False))
    models = char_models.fit(docs.where(~held_out))
    return char_models.identify(docs, models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark questions found in documents, one row for each document and question."""
    return leak_templates.find_leaks(corpus_table(spark, root, "documents"),
                                     corpus_table(spark, root, "benchmark"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives every page and reads the archives back.

    Sizes and digests of stored payloads are taken from the bytes read.
    """
    records = warc.read_archives(spark, warc.archive_pages(corpus_table(spark, root, "pages")))
    return records.select(
        "page_id", F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type", "refers_to")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return page_wrappers.main_text(corpus_table(spark, root, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document, learnt from those outside a held-out fold."""
    docs = corpus_table(spark, root, "documents")
    held_out = F.coalesce(remainder("doc_id", 5) == 1, F.lit(False))
    model, counts = katz.train(docs.where(~held_out))
    return katz.score(docs, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("bigint").alias("train_tokens"), "base_score", "score")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    return repeated_passages.drop_repeated_passages(corpus_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without lines that earlier documents hold."""
    return shared_lines.drop_shared_lines(corpus_table(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as a short code, with its error and the codebooks' digest."""
    return vector_codes.compress(corpus_table(spark, root, "embeddings"))

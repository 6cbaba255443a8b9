"""Cleans a corpus for training and turns it into tokens, stage by stage.

Each stage takes ``(spark, docs, root)`` and works on all documents that the
stage before it kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lessonscope.llm import (byte_pairs, char_models, content_sort, hamming_tries, leak_templates,
                             queries)
from lessonscope.llm.tables import corpus_table
from lessonscope.session import work_dir


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without letters or unlike every language of the corpus."""
    return char_models.keep_known_languages(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return content_sort.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return hamming_tries.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a question of the folder's benchmark."""
    return leak_templates.drop_leaks(docs, corpus_table(spark, root, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return byte_pairs.encode(docs, queries.tokenizer_file(), decoded=True)


STAGES = [
    ("language", identify_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the folder's documents, each result stored as Parquet."""
    docs = corpus_table(spark, root, "documents")
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""Corpus operators by name: each takes a session and the folder of the tables, and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from agora.llm import class_ngrams, host_trust, language_filters, leaks, mixing, near_copies, outliers, quality_grades, repeats, token_links, token_shards, warc


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def statistical_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether they fit its language and source."""
    return outliers.judge_documents(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return leaks.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for every page, by URL rules or by the links between hosts."""
    return host_trust.judge_pages(_table(spark, root, "pages"))


def class_perplexities(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of every document under a class-based bigram model."""
    return class_ngrams.scored_documents(_table(spark, root, "documents"))


def expected_grades(spark: SparkSession, root: str) -> DataFrame:
    """The expected quality grade of every document."""
    return quality_grades.graded_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest doc_id among its near-copies."""
    return near_copies.near_copy_groups(_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages as they read back from WARC archives."""
    return warc.archived_pages(_table(spark, root, "pages"))


def token_shards_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents as they read back from token shards."""
    return token_shards.token_shards(_table(spark, root, "documents"), tokenizer_file())


def mixed_sizes(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of sources takes."""
    return mixing.mixed_sizes(_table(spark, root, "documents"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings that appeared before."""
    return repeats.repeat_digests(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from its text."""
    return language_filters.document_languages(_table(spark, root, "documents"))


def token_links_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return token_links.counted_links(_table(spark, root, "documents"), *token_links.tokenizer_files(os.environ["TOKENIZER_DIR"]))

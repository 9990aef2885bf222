"""From raw documents to token shards: grade, drop near-copies and benchmark leaks, mix, and tokenize.

Each stage takes (spark, docs, root) and returns documents, but for the last,
which returns what it wrote.  ``run`` writes every stage's result to the
shared work folder, so a stage that fails starts from the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.llm import leaks, mixing, near_copies, quality_grades, token_shards
from agora.llm.entrypoints import tokenizer_file
from agora.llm.groups import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely of the best grade than not."""
    rated = quality_grades.rated_grades(spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))
    graded = quality_grades.grade(docs, quality_grades.train(docs, rated))
    return graded.where("kept").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-copies: the one with the smallest doc_id."""
    return near_copies.distinct_documents(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often, and as far, as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def write_token_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' places in the token shards."""
    return token_shards.token_shards(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_sources),
    ("token output", write_token_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

"""Which feed batches the save and import jobs reject, and how many rows cause it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import schema as S
from agora.plans.imports import import_questions_by_name, import_replies_by_name
from agora.plans.saves import apply_saves
from agora.sources import read_table


def rejected_save_batches(spark: SparkSession, root: str) -> DataFrame:
    """One row per rejected batch of every save and import feed: feed, batch_id, bad_rows."""
    t = {n: read_table(spark, root, n) for n in (*S.ENTITY_TABLES, *S.SAVE_FEEDS, "question_imports", "reply_imports")}
    parts = []
    for feed, table in S.SAVE_FEEDS.items():
        parts.append((feed, apply_saves(t[table], t[feed], table).rejected))
    parts.append(("question_imports", import_questions_by_name(t["questions"], t["users"], t["question_imports"]).rejected))
    parts.append(
        ("reply_imports", import_replies_by_name(t["replies"], t["questions"], t["users"], t["reply_imports"]).rejected)
    )
    frames = [df.select(F.lit(feed).alias("feed"), "batch_id", "bad_rows") for feed, df in parts]
    return reduce(DataFrame.unionByName, frames)


def save_batch_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row per batch of each save feed: whether it was accepted and what its rows did.

    rows counts distinct seqs; inserted and updated count rows that took effect;
    no_ops are updates naming ids absent when the batch started; bad_rows are
    rows that reject their batch.  Reconciles a feed with the state it produced.
    """
    frames = []
    for feed, table in S.SAVE_FEEDS.items():
        out = apply_saves(read_table(spark, root, table), read_table(spark, root, feed), table)
        frames.append(out.audit.select(F.lit(feed).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, frames).select(
        "feed", "batch_id", "accepted", *[F.col(c).cast("bigint") for c in ("rows", "inserted", "updated", "no_ops", "bad_rows")]
    )

"""Loading outside lists that name authors by first name and questions by body text.

A name or body resolves to the lowest id holding it, compared exactly.  A
batch in which any row does not resolve is rejected whole and uses no ids;
accepted batches get ids after the largest id before them, in seq order.
The lookup tables are aggregated to one row per name or body before the
join, so repeated names never multiply import rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.feeds import distinct_seq
from agora.functions.ranking import positions_within
from agora.plans.ledger import decide
from agora.plans.saves import largest_id


@dataclass(frozen=True)
class ImportOutcome:
    state: DataFrame
    inserted: DataFrame  # (seq, id)
    rejected: DataFrame  # (batch_id, bad_rows)
    quarantined: DataFrame
    ledger: DataFrame
    added: DataFrame


def first_holder(df: DataFrame, key: str, alias: str, out: str) -> DataFrame:
    """(alias, out): each distinct ``key`` value with the lowest id holding it."""
    return df.groupBy(F.col(key).alias(alias)).agg(F.min("id").alias(out))


def _load(state: DataFrame, rows: DataFrame, resolved: list[str], out_cols: list[str]) -> ImportOutcome:
    unresolved = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in resolved])
    rows = rows.withColumn("_bad", unresolved)
    start_max = largest_id(state)
    summary = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_insert"),
        F.count(F.when(F.col("_bad"), F.lit(1))).alias("hard_bad"),
        F.lit(None).cast("bigint").alias("soft_bad_min"),
    )
    ledger = decide(summary, start_max)
    placed = rows.join(ledger, "batch_id", "inner")
    rejects = placed.where(~F.col("accepted"))
    rejected = rejects.where("_bad").groupBy("batch_id").agg(F.count(F.lit(1)).cast("bigint").alias("bad_rows"))
    new_rows = positions_within(placed.where("accepted"), ["batch_id"], "seq", out="_pos").withColumn(
        "id", F.col("base") + F.col("_pos")
    )
    state_next = state.select("id", *out_cols).unionByName(new_rows.select("id", *out_cols))
    return ImportOutcome(
        state_next, new_rows.select("seq", "id"), rejected, rejects.drop("_bad", "accepted", "base"), ledger,
        new_rows.select("id", *out_cols),
    )


def import_questions_by_name(questions: DataFrame, users: DataFrame, imports: DataFrame) -> ImportOutcome:
    """Questions from a list naming the author by first name only."""
    authors = first_holder(users, "fname", "fname", "author_id")
    rows = distinct_seq(imports).select("seq", "batch_id", "title", "body", "fname").join(authors, "fname", "left")
    return _load(questions, rows, ["author_id"], ["title", "body", "author_id"])


def import_replies_by_name(
    replies: DataFrame, questions: DataFrame, users: DataFrame, imports: DataFrame
) -> ImportOutcome:
    """Replies from a list naming the question by body and the author by first name."""
    targets = first_holder(questions, "body", "question_body", "question_id")
    authors = first_holder(users, "fname", "fname", "user_id")
    rows = (
        distinct_seq(imports)
        .select("seq", "batch_id", "body", "question_body", "parent_id", "fname")
        .join(targets, "question_body", "left")
        .join(authors, "fname", "left")
    )
    return _load(replies, rows, ["question_id", "user_id"], ["body", "question_id", "parent_id", "user_id"])

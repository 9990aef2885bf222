"""What the save feeds did over time: versions of questions, and news for followers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions.feeds import distinct_seq
from agora.functions.lineage import cut
from agora.functions.ranking import numbered, positions_within
from agora.plans.saves import apply_saves


def question_history(questions: DataFrame, question_saves: DataFrame) -> DataFrame:
    """Every version that each question had, with the save that made it and the one that replaced it.

    A save that takes effect makes a version, even if no value changes.  Rows
    of ``questions`` are first versions without a save.  Versions are numbered
    on narrow rows and in parts, so a question with very many saves is no
    problem; titles and bodies join at the end.
    """
    columns = S.data_columns("questions")
    made = apply_saves(questions, question_saves, "questions").writes
    # Saves by batch and seq; 0 stands for the rows of questions.
    placed = numbered(made.select("id", "batch_id", "seq"), [F.col("batch_id"), F.col("seq")], "place")
    first = questions.select("id", F.lit(None).cast("long").alias("seq"), F.lit(0).cast("long").alias("place"))
    versions = cut(positions_within(first.unionByName(placed.select(*first.columns)), ["id"], "place", out="version").drop("place"))
    replaced = versions.select("id", (F.col("version") - 1).alias("version"), F.col("seq").alias("next_seq"))
    versions = versions.join(replaced, ["id", "version"], "left")

    saved = made.select("seq", *columns).join(distinct_seq(question_saves).select("seq", "saved_at"), "seq")
    out = ["id", "version", *columns, "seq", "saved_at", "next_seq"]
    original = versions.where("seq IS NULL").join(questions, "id").withColumn("saved_at", F.lit(None).cast("timestamp"))
    return original.select(*out).unionByName(versions.join(saved, "seq").select(*out))


def follower_digest(
    users: DataFrame, questions: DataFrame, replies: DataFrame, follows: DataFrame, reply_saves: DataFrame
) -> DataFrame:
    """For every follower and followed question: new replies by others, and when the latest was saved.

    Replies are summed up per question and writer first, so that a question
    with many followers and many replies never meets itself row by row.  The
    latest reply by others is the question's latest, or, for the writer of
    that one, the latest by anybody else.
    """
    new = apply_saves(replies, reply_saves, "replies").inserted.select("seq").join(distinct_seq(reply_saves), "seq")
    by_writer = new.groupBy("question_id", "user_id").agg(F.count(F.lit(1)).alias("own"), F.max("saved_at").alias("own_latest"))
    news = by_writer.groupBy("question_id").agg(F.sum("own").alias("total"), F.max(F.struct("own_latest", "user_id")).alias("last"))
    second = by_writer.join(news, "question_id").where(F.col("user_id") != F.col("last.user_id"))
    second = second.groupBy("question_id").agg(F.max("own_latest").alias("before"))
    news = news.join(second, "question_id", "left").join(questions.select(F.col("id").alias("question_id"), "title"), "question_id")

    pairs = follows.select("user_id", "question_id").distinct().join(users.select(F.col("id").alias("user_id")), "user_id")
    told = pairs.join(news, "question_id").join(by_writer, ["question_id", "user_id"], "left")
    latest = F.when(F.col("user_id") == F.col("last.user_id"), F.col("before")).otherwise(F.col("last.own_latest"))
    new_replies = F.col("total") - F.coalesce("own", F.lit(0))
    return told.where(new_replies > 0).select("user_id", "question_id", "title", new_replies.alias("new_replies"), latest.alias("latest_at"))

"""Rankings: n = 0, negative n, the rank over all rows, and ties broken by id."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from agora.functions import lineage, ranking
from agora.operators import metrics, reading, threads
from agora.sources import read_table


def _expected(root, n):
    q = pd.read_parquet(f"{root}/questions.parquet")
    c = pd.read_parquet(f"{root}/question_likes.parquet").groupby("question_id").size()
    q["num_likes"] = q["id"].map(c).fillna(0).astype(int)
    q = q.sort_values(["num_likes", "id"], ascending=[False, True])
    if n >= 0:
        q = q.head(n)
    return [(i + 1, r.id, r.num_likes) for i, r in enumerate(q.itertuples())]


@pytest.mark.parametrize("n", [0, 1, 10, 37, -1])
def test_most_liked_any_n(spark, data_dir, n):
    root = f"{data_dir}/odd"
    got = metrics.most_liked_questions(read_table(spark, root, "questions"), read_table(spark, root, "question_likes"), n)
    rows = sorted((r["rank"], r["id"], r["num_likes"]) for r in got.collect())
    assert rows == _expected(root, n)


def test_rank_over_all_rows_matches_top_k(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.01"
    monkeypatch.setattr(ranking, "TOP_K_LIMIT", 5)
    got = metrics.most_liked_questions(read_table(spark, root, "questions"), read_table(spark, root, "question_likes"), 60)
    rows = sorted((r["rank"], r["id"], r["num_likes"]) for r in got.collect())
    assert rows == _expected(root, 60)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_all_users_by_karma(spark, data_dir, adaptive):
    from fractions import Fraction

    root = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        got = metrics.top_karma_users(*[read_table(spark, root, t) for t in ("users", "questions", "question_likes")], -1).collect()
        one = spark.range(0).withColumn("v", F.lit(1))
        assert ranking.rank_by_key(one, "v", "id").count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    questions = pd.read_parquet(f"{root}/questions.parquet")
    likes = questions["id"].map(pd.read_parquet(f"{root}/question_likes.parquet").groupby("question_id").size()).fillna(0)
    known = set(pd.read_parquet(f"{root}/users.parquet")["id"])
    karma = [(-Fraction(int(g.sum()), len(g)), int(a)) for a, g in likes.groupby(questions["author_id"]) if a in known]
    assert sorted((r["rank"], r["user_id"]) for r in got) == [(i, a) for i, (_, a) in enumerate(sorted(karma), 1)]


def test_positions_within_groups(spark):
    df = spark.createDataFrame([(g, s) for g in range(3) for s in range(0, 300, 3)], "g bigint, s bigint")
    out = ranking.positions_within(df, ["g"], "s", out="pos", width=8)
    for r in out.collect():
        assert r["pos"] == r["s"] // 3 + 1


def test_top_k_per_group_with_one_hot_group(spark):
    # Made-up counts: group 0 holds 5000 members, many tied; spread 4 forces the two rounds.
    rows = [(0, m, m % 7) for m in range(5000)] + [(1, m, 1) for m in range(5)]
    df = spark.createDataFrame(rows, "g bigint, m bigint, v bigint")
    got = ranking.top_k_per_group(df, "g", "v", "m", 3, spread=4)
    assert sorted((r["g"], r["rank"], r["m"]) for r in got.collect()) == [
        (0, 1, 6), (0, 2, 13), (0, 3, 20), (1, 1, 0), (1, 2, 1), (1, 3, 2)
    ]


def test_tasks_hold_a_limited_number_of_rows(spark, monkeypatch):
    """Small rows are dealt by their number, for reply trees too; the session's settings stay as they were."""
    monkeypatch.setattr(lineage, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(lineage, "LEAST_ROWS", 500)
    before, broadcast = (spark.conf.get(f"spark.sql.{name}") for name in ("shuffle.partitions", "autoBroadcastJoinThreshold"))
    # Tables as small as these would otherwise be sent to all tasks.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    replies = spark.range(10_000).select("id", F.lit(1).cast("long").alias("question_id"), F.when(F.col("id") % 10 > 0, F.col("id") - 1).alias("parent_id"))
    try:
        results = [threads.reply_subtree_sizes(replies), reading.thread_reading_order(replies)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    for found in results:
        sizes = found.groupBy(F.spark_partition_id()).count().select("count").collect()
        assert sum(r["count"] for r in sizes) == 10_000 and max(r["count"] for r in sizes) < 1500
    assert spark.conf.get("spark.sql.shuffle.partitions") == before

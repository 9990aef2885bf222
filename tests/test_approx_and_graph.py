"""Approximate reports within their error bounds, influence rank against a dense power iteration,
and suggestions against a held-out split."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from agora import entrypoints as E
from agora import schema as S
from agora.operators import recommend


def _pd(root, t):
    return pd.read_parquet(f"{root}/{t}.parquet")


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_distinct_likers_within_bounds(spark, root):
    exact = _pd(root, "question_likes").groupby("question_id")["user_id"].nunique().to_dict()
    got = {r["question_id"]: r["approx_likers"] for r in E.approx_distinct_likers_per_question(spark, root).collect()}
    assert set(got) == set(exact)
    for q, c in exact.items():
        assert abs(got[q] - c) <= (5 if c <= 100 else 0.05 * c), (q, c, got[q])


def test_heavy_hitters_within_bounds(spark, root):
    likes = _pd(root, "question_likes")
    t = len(likes)
    exact = likes.groupby("question_id").size().to_dict()
    got = {r["question_id"]: r["est_likes"] for r in E.approx_most_liked_questions(spark, root).collect()}
    for q, c in exact.items():
        if c >= 0.01 * t:
            assert q in got
    for q, e in got.items():
        assert exact[q] >= 0.009 * t
        assert abs(e - exact[q]) <= 0.001 * t


def test_quantiles_within_rank_bounds(spark, root):
    counts = _pd(root, "question_likes").groupby("question_id").size()
    pop = np.sort(_pd(root, "questions")["id"].map(counts).fillna(0).astype(int).to_numpy())
    n = len(pop)
    rows = {r["p"]: r["value"] for r in E.approx_like_count_quantiles(spark, root).collect()}
    assert sorted(rows) == [0.5, 0.9, 0.99, 0.999]
    for p, v in rows.items():
        lo, hi = np.searchsorted(pop, v, "left"), np.searchsorted(pop, v, "right")
        assert hi > lo, "value must be a member"
        assert lo - 0.005 * n <= p * n <= hi + 0.005 * n


def test_active_users_within_two_percent(spark, root):
    ids = pd.concat([
        _pd(root, "questions")["author_id"], _pd(root, "replies")["user_id"],
        _pd(root, "question_follows")["user_id"], _pd(root, "question_likes")["user_id"],
    ]).dropna().nunique()
    got = E.approx_distinct_active_users(spark, root).collect()[0]["active_users"]
    assert abs(got - ids) <= 0.02 * ids


def test_influence_rank_matches_dense_power_iteration(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    users, questions, likes = _pd(root, "users"), _pd(root, "questions"), _pd(root, "question_likes")
    ids = users["id"].tolist()
    pos = {u: i for i, u in enumerate(ids)}
    n = len(ids)
    author = dict(zip(questions["id"], questions["author_id"]))
    w = np.zeros((n, n))
    for q, u in zip(likes["question_id"], likes["user_id"]):
        v = author.get(q)
        if v is not None and u in pos and v in pos and u != v:
            w[pos[u], pos[v]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = (1 - 0.85) / n + 0.85 * (share @ w + dangling / n)
    got = {row["user_id"]: row["rank_score"] for row in E.user_influence_rank(spark, root).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for u in ids:
        assert abs(got[u] - r[pos[u]]) <= 1e-3 * r[pos[u]]


def test_suggestions_beat_popularity_on_held_out_follows(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    follows = spark.read.schema(S.QUESTION_FOLLOWS).parquet(f"{root}/question_follows.parquet")
    held = follows.sample(fraction=0.2, seed=3)
    train = follows.exceptAll(held)
    users = spark.read.schema(S.USERS).parquet(f"{root}/users.parquet")
    questions = spark.read.schema(S.QUESTIONS).parquet(f"{root}/questions.parquet")
    likes = spark.read.schema(S.QUESTION_LIKES).parquet(f"{root}/question_likes.parquet")
    recs = recommend.recommend_questions_to_follow(users, questions, train, likes, k=10)
    rows = recs.collect()
    per_user = pd.DataFrame([r.asDict() for r in rows])
    assert per_user.groupby("user_id")["rank"].max().max() <= 10
    assert not per_user.duplicated(["user_id", "question_id"]).any()
    seen = {(r["user_id"], r["question_id"]) for r in train.collect()}
    assert not any((u, q) in seen for u, q in zip(per_user["user_id"], per_user["question_id"]))
    hidden = {(r["user_id"], r["question_id"]) for r in held.collect()} - seen
    hits = sum((u, q) in hidden for u, q in zip(per_user["user_id"], per_user["question_id"]))
    popular = [r["question_id"] for r in train.groupBy("question_id").count().orderBy("count", ascending=False)
               .limit(10).collect()]
    base = sum((u, q) in hidden for u in per_user["user_id"].unique() for q in popular)
    assert hits >= base


def test_new_users_get_popular_questions_and_ids_may_be_large(spark):
    # Made-up forum with ids beyond 32 bits: users 3 and 4 have done nothing but write.
    big = 1 << 40
    users = spark.createDataFrame([(big + i, "f", "l") for i in range(5)], S.USERS)
    questions = spark.createDataFrame([(big + q, "t", "b", big + 3 if q in (1, 2) else big) for q in range(6)], S.QUESTIONS)
    likes = spark.createDataFrame([(big + q, big + u) for u in range(3) for q in range(u, 4)], S.QUESTION_LIKES)
    follows = spark.createDataFrame([(big + 3, big + 1)], S.QUESTION_FOLLOWS)
    got = {}
    for r in recommend.recommend_questions_to_follow(users, questions, follows, likes, k=3).orderBy("user_id", "rank").collect():
        got.setdefault(r["user_id"] - big, []).append(r["question_id"] - big)
    # Most engagement: question 3, then 2, 1, 0, and 4 and 5 with none.
    assert got[4] == [3, 2, 1] and got[3] == [3, 0, 4]
    assert set(got) == set(range(5)) and 3 not in got[1]
    nothing = recommend.recommend_questions_to_follow(users, questions, follows.limit(0), likes.limit(0), k=2)
    assert nothing.count() == 10

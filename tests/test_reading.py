"""The reading order of discussions against a walk through each thread."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from agora import entrypoints as E
from agora.operators import reading
from agora.operators.reading import REPLIES_BELOW_SQL, thread_reading_order
from agora.sources import read_table
from tests.helpers import assert_same_rows, duck


def _walked(replies: dict[int, tuple]) -> list[tuple]:
    """Rows of (id, question_id, position, depth) from {id: (question_id, parent_id)}."""
    up = {i: p if p in replies and replies[p][0] == q else None for i, (q, p) in replies.items()}
    for start in sorted(up):
        seen, at = {start}, up[start]
        while at is not None and at not in seen:
            seen.add(at)
            at = up[at]
        if at == start:
            up[start] = None
    below, place, out = defaultdict(list), defaultdict(int), []
    for i in sorted(up, reverse=True):
        below[up[i]].append(i)
    stack = [(i, 0) for i in below[None]]
    while stack:
        i, depth = stack.pop()
        question = replies[i][0]
        place[question] += 1
        out.append((i, question, place[question], depth))
        stack += [(child, depth + 1) for child in below[i]]
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_order_of_sample_threads(spark, data_dir, scale):
    replies = read_table(spark, f"{data_dir}/{scale}", "replies")
    rows = {r["id"]: (r["question_id"], r["parent_id"]) for r in replies.collect()}
    assert_same_rows(thread_reading_order(replies, width=50), _walked(rows))


def test_circles_and_foreign_parents(spark):
    # Made-up threads: 3, 5 and 4 are a circle, 2 answers itself, 7 names a reply of another question, 8 a missing one.
    rows = {1: (1, None), 2: (1, 2), 3: (1, 5), 4: (1, 3), 5: (1, 4), 6: (1, 1), 7: (2, 1), 8: (2, 99), 9: (1, 5), 10: (1, 1)}
    replies = spark.createDataFrame([(i, q, p) for i, (q, p) in rows.items()], "id long, question_id long, parent_id long")
    assert_same_rows(thread_reading_order(replies), _walked(rows))


def test_large_discussions_are_shared_by_tasks(spark, data_dir, monkeypatch):
    # Questions with more than 25 replies count as large here.
    monkeypatch.setattr(reading, "LARGE", 20_000)
    replies = read_table(spark, f"{data_dir}/odd", "replies")
    rows = {r["id"]: (r["question_id"], r["parent_id"]) for r in replies.collect()}
    assert_same_rows(thread_reading_order(replies, width=50), _walked(rows))


def test_deep_threads_take_no_more_jobs_than_flat_ones(spark):
    jobs = []
    for depth in (1, 500):
        # Made-up threads: each reply answers the one before it, up to this depth.
        above = F.when(F.col("id") % depth > 0, F.col("id") - 1)
        replies = spark.range(2000).select("id", F.expr("id div 500").alias("question_id"), above.alias("parent_id"))
        spark.sparkContext.setJobGroup(f"threads-{depth}", "reading order")
        try:
            deepest = thread_reading_order(replies).agg(F.max("depth")).first()[0]
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert deepest == depth - 1
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"threads-{depth}")))
    assert jobs[0] == jobs[1] > 0


def test_everything_below_a_reply_is_one_range(spark, data_dir, scratch):
    root, store = f"{data_dir}/odd", f"{scratch}/store"
    assert_same_rows(E.replies_below(spark, root, 6, store), duck(root).execute(REPLIES_BELOW_SQL).fetchall())
    replies = {r["id"]: r for r in read_table(spark, root, "replies").collect()}
    for top in (4, 26, 27, 999_999):
        depth = {top: 0}
        for i in sorted(replies):
            chain, at = [], i
            while at in replies and at not in depth and at not in chain and replies[at]["question_id"] == replies.get(top, replies[i])["question_id"]:
                chain.append(at)
                at = replies[at]["parent_id"]
            for n, below in enumerate(reversed(chain), 1):
                if at in depth:
                    depth[below] = depth[at] + n
        del depth[top]
        found = E.replies_below(spark, root, top, store)
        assert {r["id"]: r["depth"] for r in found.collect()} == depth
    plan = E.replies_below(spark, root, 6, store)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(position" in plan and "Join" not in plan


def test_pages_hold_whole_discussions_in_order(spark, data_dir):
    root = f"{data_dir}/odd"
    replies = {r["id"]: r for r in read_table(spark, root, "replies").collect()}
    users = {r["id"]: (r["fname"], r["lname"]) for r in read_table(spark, root, "users").collect()}
    pages = {}
    for i, question, position, depth in _walked({i: (r["question_id"], r["parent_id"]) for i, r in replies.items()}):
        pages.setdefault(question, []).append((position, (i, depth, replies[i]["user_id"], *users.get(replies[i]["user_id"], (None, None)), replies[i]["body"])))
    likes, follows = (Counter(r["question_id"] for r in read_table(spark, root, t).collect()) for t in ("question_likes", "question_follows"))
    want = {
        q["id"]: (q["title"], q["body"], q["author_id"], *users.get(q["author_id"], (None, None)), likes[q["id"]], follows[q["id"]], [r for _, r in sorted(pages.get(q["id"], []))])
        for q in read_table(spark, root, "questions").collect()
    }
    got = E.question_pages(spark, root).collect()
    assert {r["id"]: (*r[1:8], [tuple(x) for x in r["replies"]]) for r in got} == want and len(got) == len(want)

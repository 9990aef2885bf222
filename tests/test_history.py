"""Versions of questions and news for followers, against hand-worked rows and row-by-row counts."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pytest

from agora import entrypoints as E
from agora import schema as S
from agora.plans.cleaning import fallen_replies
from agora.plans.history import question_history
from agora.plans.saves import apply_saves
from agora.sources import read_table
from tests.helpers import assert_same_rows


def test_versions_of_questions(spark):
    # Made-up saves: an edit that changes nothing, an insert with a later edit, a rejected batch and a no-op.
    day = datetime(2026, 1, 1)
    questions = spark.createDataFrame([{"id": 1, "title": "a", "body": "b", "author_id": 7}], S.SCHEMAS["questions"])
    saves = [(1, 0, 1, "a", 7), (2, 0, None, "n", 7), (3, 1, 2, "m", 7), (3, 1, 2, "m", 7), (4, 2, 1, None, 7), (5, 3, 99, "x", 7), (6, 3, 1, "z", 8)]
    rows = [{"seq": s, "batch_id": b, "id": i, "title": t, "body": "b", "author_id": a, "saved_at": day} for s, b, i, t, a in saves]
    feed = spark.createDataFrame(rows, S.SCHEMAS["question_saves"])
    assert_same_rows(question_history(questions, feed), [
        (1, 1, "a", "b", 7, None, None, 1), (1, 2, "a", "b", 7, 1, day, 6), (1, 3, "z", "b", 8, 6, day, None),
        (2, 1, "n", "b", 7, 2, day, 3), (2, 2, "m", "b", 7, 3, day, None),
    ])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_current_versions_are_the_saved_questions(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    current = E.question_history(spark, root).where("next_seq IS NULL").select("id", "title", "body", "author_id")
    saved = apply_saves(read_table(spark, root, "questions"), read_table(spark, root, "question_saves"), "questions").state
    assert_same_rows(current, [tuple(r) for r in saved.select(*current.columns).collect()])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_digest_counts_replies_by_others(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    t = {n: read_table(spark, root, n) for n in ("users", "questions", "replies", "question_follows", "reply_saves")}
    times = {r["seq"]: r["saved_at"] for r in t["reply_saves"].collect()}
    news = defaultdict(list)
    for r in apply_saves(t["replies"], t["reply_saves"], "replies").writes.join(t["reply_saves"].where("id IS NULL").select("seq").distinct(), "seq").collect():
        news[r["question_id"]].append((r["user_id"], times[r["seq"]]))
    users, titles = {r["id"] for r in t["users"].collect()}, {r["id"]: r["title"] for r in t["questions"].collect()}
    expected = []
    for user, question in {(r["user_id"], r["question_id"]) for r in t["question_follows"].collect()}:
        seen = [at for writer, at in news[question] if writer != user]
        if seen and user in users and question in titles:
            expected.append((user, question, titles[question], len(seen), max(seen)))
    assert expected
    assert_same_rows(E.follower_digest(spark, root), expected)


def test_replies_fall_with_those_above(spark):
    # Made-up threads: 1 falls, with 2 to 4 below it; 5 stands; 6 and 7 are a circle, 8 hangs below it; 9 answers itself.
    up = {1: None, 2: 1, 3: 2, 4: 3, 5: None, 6: 7, 7: 6, 8: 7, 9: 9}
    replies = spark.createDataFrame([(i, p, i == 1) for i, p in up.items()], "id long, parent_id long, falls boolean")
    assert {r["id"] for r in fallen_replies(replies).collect()} == {1, 2, 3, 4}

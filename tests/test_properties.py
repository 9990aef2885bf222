"""Randomised properties: save feeds on generated rows agree with a row-by-row replay, whatever
the partitioning; top n is a prefix of top n+1; first responders agree with a walk up each
reply's parents."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from agora import schema as S
from agora.operators import metrics, threads
from agora.plans.saves import apply_saves
from tests.replay import replay_saves

# Made-up users and save rows: small id range so updates, unknown ids and NULL names all occur.
names = st.one_of(st.none(), st.sampled_from(["Ada", "ada", "Bo", "", " Ng", "Ruiz"]))
save_row = st.tuples(st.one_of(st.none(), st.integers(1, 12)), names, names)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    start=st.lists(st.tuples(st.sampled_from(["Ada", "Bo"]), st.sampled_from(["Ng", "Ruiz"])), max_size=6),
    feed=st.lists(save_row, min_size=1, max_size=30),
    batch_len=st.integers(1, 5),
    copies=st.lists(st.integers(0, 29), max_size=4),
    parts=st.integers(1, 5),
)
def test_saves_match_replay_on_generated_feeds(spark, start, feed, batch_len, copies, parts):
    users = pd.DataFrame([(i + 1, f, l) for i, (f, l) in enumerate(start)], columns=["id", "fname", "lname"])
    rows = [(seq, seq // batch_len, i, f, l, datetime(2026, 1, 1)) for seq, (i, f, l) in enumerate(feed)]
    rows += [rows[c] for c in copies if c < len(rows)]
    state = spark.createDataFrame([tuple(r) for r in users.itertuples(index=False)], S.USERS).repartition(parts)
    fd = spark.createDataFrame(rows, S.USER_SAVES).repartition(parts)
    out = apply_saves(state, fd, "users")
    got = {r["id"]: {"fname": r["fname"], "lname": r["lname"]} for r in out.state.collect()}
    feed_pd = pd.DataFrame(rows, columns=["seq", "batch_id", "id", "fname", "lname", "saved_at"]).astype({"id": "object"})
    want, rejected = replay_saves(users, feed_pd, "users")
    assert got == want
    assert {r["batch_id"]: r["bad_rows"] for r in out.rejected.collect()} == rejected


def test_top_n_is_a_prefix_of_top_n_plus_one(spark, data_dir):
    root = f"{data_dir}/odd"
    q = spark.read.schema(S.QUESTIONS).parquet(f"{root}/questions.parquet")
    lk = spark.read.schema(S.QUESTION_LIKES).parquet(f"{root}/question_likes.parquet")
    prev = None
    for n in (1, 2, 5, 6, 20):
        ids = [r["id"] for r in metrics.most_liked_questions(q, lk, n).collect()]
        assert len(ids) == n
        if prev is not None:
            assert ids[: len(prev)] == prev
        prev = ids


@pytest.mark.parametrize("k", [1, 2, 3, 7])
def test_whole_table_joins_agree_with_one_key_lookups(spark, data_dir, k):
    from collections import Counter

    from agora import entrypoints as E

    root = f"{data_dir}/odd"
    questions = {r["id"] for r in spark.read.parquet(f"{root}/questions.parquet").select("id").collect()}
    users = {r["id"] for r in spark.read.parquet(f"{root}/users.parquet").select("id").collect()}
    whole = E.question_likers(spark, root).where(f"question_id = {k}")
    one = E.likers_for_question(spark, root, k)
    expect = Counter((r["id"], r["fname"], r["lname"]) for r in one.collect()) if k in questions else Counter()
    assert Counter((r["user_id"], r["user_fname"], r["user_lname"]) for r in whole.collect()) == expect
    mine = E.user_followed_questions(spark, root).where(f"user_id = {k}")
    theirs = E.followed_questions_for_user(spark, root, k)
    expect = Counter(tuple(r) for r in theirs.collect()) if k in users else Counter()
    assert Counter((r["question_id"], r["question_title"], r["question_body"], r["question_author_id"])
                   for r in mine.collect()) == expect


def _brute_depth(parent: dict, rid: int):
    """Steps from a reply to its thread root by walking parents; None when the walk meets a cycle."""
    seen, cur, d = {rid}, rid, 0
    while parent[cur] is not None and parent[cur] in parent:
        cur = parent[cur]
        if cur in seen:
            return None
        seen.add(cur)
        d += 1
    return d


# Made-up replies: parents may be missing, self-referencing or form cycles; users may be NULL or unknown.
reply_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 14)), st.one_of(st.none(), st.integers(1, 5))),
    min_size=1, max_size=12,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=reply_rows, n=st.sampled_from([1, 3, 10]), parts=st.integers(1, 4))
def test_first_responders_match_a_brute_force_walk(spark, rows, n, parts):
    replies = [(i + 1, f"r{i + 1}", 1, p, u) for i, (p, u) in enumerate(rows)]
    parent = {r[0]: r[3] for r in replies}
    known_users = [(1, "Ada", "Ng"), (2, "Bo", "Ruiz"), (3, "Cy", None)]
    per_user: dict[int, list] = {}
    for rid, _, _, p, u in replies:
        if u is not None:
            per_user.setdefault(u, []).append((p is None, _brute_depth(parent, rid)))
    names_of = {u: (f, l) for u, f, l in known_users}
    want = []
    for u, items in per_user.items():
        depths = [d for _, d in items if d is not None]
        avg = round(sum(depths) / len(depths), 9) if depths else None
        want.append((u, *names_of.get(u, (None, None)), sum(1 for direct, _ in items if direct), len(items), avg))
    want.sort(key=lambda w: (-w[3], w[0]))
    want = [(i + 1, *w) for i, w in enumerate(want[:n])]
    r = spark.createDataFrame(replies, S.REPLIES).repartition(parts)
    u = spark.createDataFrame(known_users, S.USERS)
    got = [tuple(round(v, 9) if isinstance(v, float) else v for v in x)
           for x in threads.first_responders(r, u, n).collect()]
    assert got == want

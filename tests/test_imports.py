"""Imports by name and the rejected-batch report agree with row-by-row replays."""

from __future__ import annotations

import pandas as pd
import pytest

from agora.plans.imports import import_questions_by_name, import_replies_by_name
from agora.plans.rejections import rejected_save_batches
from agora.sources import read_table
from tests.replay import _none, lowest_by, replay_imports, replay_saves

SAVE_FEEDS = {"user_saves": "users", "question_saves": "questions", "reply_saves": "replies"}


def _pd(root, t):
    return pd.read_parquet(f"{root}/{t}.parquet")


def _question_resolver(users):
    by_name = lowest_by(users, "fname")

    def resolve(r):
        a = by_name.get(r["fname"])
        return None if a is None else {"title": _none(r["title"]), "body": _none(r["body"]), "author_id": a}
    return resolve


def _reply_resolver(users, questions):
    by_name, by_body = lowest_by(users, "fname"), lowest_by(questions, "body")

    def resolve(r):
        u, q = by_name.get(r["fname"]), by_body.get(r["question_body"])
        if u is None or q is None:
            return None
        return {"body": r["body"], "question_id": q, "parent_id": _none(r["parent_id"]), "user_id": u}
    return resolve


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_imports_match_replay(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    users, questions, replies = _pd(root, "users"), _pd(root, "questions"), _pd(root, "replies")
    t = {n: read_table(spark, root, n) for n in ("users", "questions", "replies", "question_imports", "reply_imports")}

    out = import_questions_by_name(t["questions"], t["users"], t["question_imports"])
    want, want_rej = replay_imports(questions, _pd(root, "question_imports"), _question_resolver(users),
                                    ["title", "body", "author_id"])
    assert {r["id"]: {"title": r["title"], "body": r["body"], "author_id": r["author_id"]}
            for r in out.state.collect()} == want
    assert {r["batch_id"]: r["bad_rows"] for r in out.rejected.collect()} == want_rej

    out = import_replies_by_name(t["replies"], t["questions"], t["users"], t["reply_imports"])
    cols = ["body", "question_id", "parent_id", "user_id"]
    want, want_rej = replay_imports(replies, _pd(root, "reply_imports"), _reply_resolver(users, questions), cols)
    assert {r["id"]: {c: r[c] for c in cols} for r in out.state.collect()} == want
    assert {r["batch_id"]: r["bad_rows"] for r in out.rejected.collect()} == want_rej


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejected_batches_report(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    users, questions = _pd(root, "users"), _pd(root, "questions")
    want = {}
    for feed, table in SAVE_FEEDS.items():
        _, rej = replay_saves(_pd(root, table), _pd(root, feed), table)
        want.update({(feed, b): n for b, n in rej.items()})
    _, rej = replay_imports(questions, _pd(root, "question_imports"), _question_resolver(users), ["title", "body", "author_id"])
    want.update({("question_imports", b): n for b, n in rej.items()})
    _, rej = replay_imports(_pd(root, "replies"), _pd(root, "reply_imports"), _reply_resolver(users, questions),
                            ["body", "question_id", "parent_id", "user_id"])
    want.update({("reply_imports", b): n for b, n in rej.items()})
    got = {(r["feed"], r["batch_id"]): r["bad_rows"] for r in rejected_save_batches(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batch_audit_agrees_with_replay(spark, data_dir, scale):
    from agora.plans.rejections import save_batch_audit

    root = f"{data_dir}/{scale}"
    audit = save_batch_audit(spark, root).collect()
    for feed, table in SAVE_FEEDS.items():
        _, rej = replay_saves(_pd(root, table), _pd(root, feed), table)
        rows = [r for r in audit if r["feed"] == feed]
        assert {r["batch_id"] for r in rows if not r["accepted"]} == set(rej)
        assert {r["batch_id"]: r["bad_rows"] for r in rows if not r["accepted"]} == rej
        assert sum(r["rows"] for r in rows) == _pd(root, feed)["seq"].nunique()
        for r in rows:
            assert r["rows"] >= r["inserted"] + r["updated"] + r["no_ops"]
            if r["accepted"]:
                assert r["bad_rows"] == 0 and r["rows"] == r["inserted"] + r["updated"] + r["no_ops"]

"""Refreshing the whole forum against row-by-row replays of every feed."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from agora import schema as S
from agora.plans.refresh import changed_rows, refresh, refresh_changes, refresh_forum
from tests.replay import _none, lowest_by, replay_imports, replay_saves


def replayed(root) -> tuple[dict[str, pd.DataFrame], dict[str, pd.DataFrame]]:
    """The five tables before and after all feeds, one row at a time."""
    read = lambda t: pd.read_parquet(f"{root}/{t}.parquet")
    old = {t: read(t) for t in S.STATE_TABLES}
    new = dict(old)

    def frame(rows, table):
        columns = S.data_columns(table)
        return pd.DataFrame([(i, *(v[c] for c in columns)) for i, v in rows.items()], columns=["id", *columns], dtype=object)

    by_name = lowest_by(new["users"], "fname")
    question = lambda r: {"title": r["title"], "body": r["body"], "author_id": by_name[r["fname"]]} if r["fname"] in by_name else None
    new["questions"] = frame(replay_imports(new["questions"], read("question_imports"), question, S.data_columns("questions"))[0], "questions")
    by_body = lowest_by(new["questions"], "body")

    def reply(r):
        if r["fname"] not in by_name or r["question_body"] not in by_body:
            return None
        return {"body": r["body"], "question_id": by_body[r["question_body"]], "parent_id": _none(r["parent_id"]), "user_id": by_name[r["fname"]]}

    new["replies"] = frame(replay_imports(new["replies"], read("reply_imports"), reply, S.data_columns("replies"))[0], "replies")
    for feed, table in S.SAVE_FEEDS.items():
        new[table] = frame(replay_saves(new[table], read(feed), table)[0], table)
    links = read("link_appends").drop_duplicates("seq")
    for table, kind in S.LINK_KINDS.items():
        new[table] = pd.concat([new[table], links[links["link"] == kind][["question_id", "user_id"]]])
    return old, new


def rows_of(frame: pd.DataFrame) -> Counter:
    return Counter(tuple(_none(v) for v in r) for r in frame.itertuples(index=False))


def test_links_that_were_there_before_are_not_compared(spark, data_dir, scratch, monkeypatch):
    compared = {}

    def noted(before, after):
        compared[before.table] = set(before.folders) - set(after.folders)
        return changed_rows(before, after)

    monkeypatch.setattr("agora.plans.refresh.changed_rows", noted)
    refresh_changes(spark, f"{data_dir}/sf0.001", f"{scratch}/store")
    assert compared["question_follows"] == compared["question_likes"] == set()

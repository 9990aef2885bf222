"""Write jobs: committed snapshots, quarantine, handed-back ids, resume and link appends."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from agora import entrypoints as E
from agora.plans import jobs
from tests.replay import replay_saves


def _sf(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize("name,feed,table,ins,upd", [
    ("apply_user_saves", "user_saves", "users", True, True),
    ("insert_questions", "question_saves", "questions", True, False),
    ("update_replies", "reply_saves", "replies", False, True),
])
def test_job_result_matches_replay(spark, data_dir, name, feed, table, ins, upd):
    root = _sf(data_dir)
    got = getattr(E, name)(spark, root)
    rows, _ = replay_saves(pd.read_parquet(f"{root}/{table}.parquet"), pd.read_parquet(f"{root}/{feed}.parquet"),
                           table, ins, upd)
    assert Counter(tuple(r) for r in got.collect()) == Counter((i, *values.values()) for i, values in rows.items())


def test_link_append_counts_each_seq_once_across_runs(spark, data_dir, scratch):
    root = _sf(data_dir)
    store_root = f"{scratch}/links"
    once = Counter(tuple(r) for r in jobs.run_link_append(spark, root, store_root).collect())
    again = Counter(tuple(r) for r in jobs.run_link_append(spark, root, store_root).collect())
    assert once == again
    feed = pd.read_parquet(f"{root}/link_appends.parquet").drop_duplicates("seq")
    base = len(pd.read_parquet(f"{root}/question_follows.parquet")) + len(pd.read_parquet(f"{root}/question_likes.parquet"))
    assert sum(once.values()) == base + len(feed)


def test_insert_then_update_runs_share_a_store(spark, data_dir, scratch):
    root = _sf(data_dir)
    store_root = f"{scratch}/mixed"
    jobs.run_saves(spark, root, store_root, "user_saves", updates=False)
    both = {tuple(r) for r in jobs.run_saves(spark, root, store_root, "user_saves", inserts=False).collect()}
    upd_only = {tuple(r) for r in jobs.run_saves(spark, root, f"{scratch}/ins", "user_saves", updates=False).collect()}
    assert both != upd_only  # the update run still applied its batches after the insert run
    assert len(both) == len(upd_only)

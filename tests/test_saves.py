"""Save feeds applied as set operations agree with a row-by-row replay."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
import pytest

from agora import schema as S
from agora.plans.saves import apply_saves
from agora.sources import read_table
from tests.replay import replay_saves

FEEDS = [("user_saves", "users"), ("question_saves", "questions"), ("reply_saves", "replies")]
MODES = [(True, True), (True, False), (False, True)]


def _as_dict(df, table):
    cols = S.data_columns(table)
    out = {}
    for r in df.collect():
        assert r["id"] not in out, f"duplicate id {r['id']}"
        out[r["id"]] = {c: r[c] for c in cols}
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("feed,table", FEEDS)
@pytest.mark.parametrize("inserts,updates", MODES)
def test_saves_match_replay(spark, data_dir, scale, feed, table, inserts, updates):
    root = f"{data_dir}/{scale}"
    state = read_table(spark, root, table)
    fd = read_table(spark, root, feed)
    out = apply_saves(state, fd, table, inserts=inserts, updates=updates)
    want_rows, want_rejected = replay_saves(
        pd.read_parquet(f"{root}/{table}.parquet"), pd.read_parquet(f"{root}/{feed}.parquet"), table, inserts, updates
    )
    assert _as_dict(out.state, table) == want_rows
    assert {r["batch_id"]: r["bad_rows"] for r in out.rejected.collect()} == want_rejected


def test_update_to_id_inserted_by_earlier_batch(spark):
    # Made-up rows: batch 0 inserts id 3; batch 1 blanks a name of id 3 (rejects),
    # batch 2 updates id 4, which exists only if batch 1 had been accepted.
    users = spark.createDataFrame([(1, "Ada", "Ng"), (2, "Bo", "Ruiz")], S.USERS)
    rows = [
        (1, 0, None, "Cy", "Oh"),
        (2, 1, 3, None, "Oh"),
        (3, 1, None, "Di", "Ma"),
        (4, 2, 4, "Ed", "Xu"),
        (5, 2, 3, "Cy", "Lee"),
        (5, 2, 3, "Cy", "Lee"),
        (6, 3, None, "Fa", "Yu"),
    ]
    feed = spark.createDataFrame(
        [(s, b, i, f, l, datetime(2026, 1, 1)) for s, b, i, f, l in rows], S.USER_SAVES
    )
    out = apply_saves(users, feed, "users")
    got = {r["id"]: (r["fname"], r["lname"]) for r in out.state.collect()}
    assert got == {1: ("Ada", "Ng"), 2: ("Bo", "Ruiz"), 3: ("Cy", "Lee"), 4: ("Fa", "Yu")}
    assert {r["batch_id"]: r["bad_rows"] for r in out.rejected.collect()} == {1: 1}
    assert sorted((r["seq"], r["id"]) for r in out.inserted.collect()) == [(1, 3), (6, 4)]


def test_empty_table_starts_ids_at_one(spark):
    users = spark.createDataFrame([], S.USERS)
    feed = spark.createDataFrame(
        [(1, 0, None, "A", "B", datetime(2026, 1, 1)), (2, 0, None, "C", "D", datetime(2026, 1, 1))],
        S.USER_SAVES,
    )
    out = apply_saves(users, feed, "users")
    assert sorted(r["id"] for r in out.state.collect()) == [1, 2]


def test_chained_conditional_rejections(spark):
    # Made-up rows.  Batch 0 inserts id 3.  Batch 1 inserts a row and blanks id 3, so it is
    # rejected and id 4 is never created.  Batch 2 blanks id 4: a no-op, so it is accepted and
    # its insert takes id 4.  Deciding all batches at once would wrongly reject batch 2.
    users = spark.createDataFrame([(1, "Ada", "Ng"), (2, "Bo", "Ruiz")], S.USERS)
    rows = [
        (1, 0, None, "Cy", "Oh"),
        (2, 1, None, "Di", "Ma"),
        (3, 1, 3, None, "Oh"),
        (4, 2, 4, None, "Xu"),
        (5, 2, None, "Ed", "Li"),
    ]
    feed = spark.createDataFrame([(s, b, i, f, l, datetime(2026, 1, 1)) for s, b, i, f, l in rows], S.USER_SAVES)
    out = apply_saves(users, feed, "users")
    got = {r["id"]: (r["fname"], r["lname"]) for r in out.state.collect()}
    assert got == {1: ("Ada", "Ng"), 2: ("Bo", "Ruiz"), 3: ("Cy", "Oh"), 4: ("Ed", "Li")}
    assert {r["batch_id"]: r["bad_rows"] for r in out.rejected.collect()} == {1: 1}
    pdf = pd.DataFrame(rows, columns=["seq", "batch_id", "id", "fname", "lname"]).astype({"id": "object"})
    want, rejected = replay_saves(users.toPandas(), pdf, "users")
    assert got == {k: (v["fname"], v["lname"]) for k, v in want.items()} and rejected == {1: 1}

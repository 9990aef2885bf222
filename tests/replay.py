"""Row-by-row replays of the feed rules, used as brute-force references in tests."""

from __future__ import annotations

import pandas as pd

from agora import schema as S


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA else v


def replay_saves(state: pd.DataFrame, feed: pd.DataFrame, table: str, inserts=True, updates=True):
    """Apply a save feed batch by batch, row by row. Returns (rows dict, rejected {batch: bad})."""
    cols = S.data_columns(table)
    req = S.REQUIRED[table]
    rows = {int(r["id"]): {c: _none(r[c]) for c in cols} for _, r in state.iterrows()}
    feed = feed.drop_duplicates("seq")
    rejected = {}
    for b, grp in sorted(feed.groupby("batch_id"), key=lambda x: x[0]):
        grp = grp.sort_values("seq")
        start = set(rows)
        top = max(rows) if rows else 0
        bad = 0
        staged = []
        for _, r in grp.iterrows():
            rid = _none(r["id"])
            vals = {c: _none(r[c]) for c in cols}
            if rid is None and not inserts:
                continue
            if rid is not None and not updates:
                continue
            if rid is not None and int(rid) not in start:
                continue
            if any(vals[c] is None for c in req):
                bad += 1
            staged.append((rid, vals, int(r["seq"])))
        if bad:
            rejected[int(b)] = bad
            continue
        for rid, vals, seq in staged:
            if rid is None:
                top += 1
                rows[top] = vals
            else:
                rows[int(rid)] = vals
    return rows, rejected


def replay_imports(state: pd.DataFrame, imports: pd.DataFrame, resolve, cols):
    """Load import batches row by row; ``resolve(row)`` gives a dict of resolved columns or None."""
    rows = {int(r["id"]): {c: _none(r[c]) for c in cols} for _, r in state.iterrows()}
    rejected = {}
    for b, grp in sorted(imports.drop_duplicates("seq").groupby("batch_id"), key=lambda x: x[0]):
        grp = grp.sort_values("seq")
        resolved = [resolve(r) for _, r in grp.iterrows()]
        bad = sum(1 for x in resolved if x is None)
        if bad:
            rejected[int(b)] = bad
            continue
        top = max(rows) if rows else 0
        for x in resolved:
            top += 1
            rows[top] = x
    return rows, rejected


def lowest_by(df: pd.DataFrame, key: str) -> dict:
    return df.groupby(key)["id"].min().to_dict()

"""Hard negatives against a full search over small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from agora.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score string"


def full_search(rows, every, n_positives=5, n_negatives=3):
    """All anchors against all rows, in plain integers."""
    rows = [(i, [int(np.floor(256 * float(x))) for x in v], label) for i, v, label in rows]
    out = []
    for i, a, label in rows:
        if i % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), j, other) for j, v, other in rows)
        for p, j, _ in [s for s in scored if s[2] == label and s[1] != i][:n_positives]:
            hard = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:n_negatives]
            out += [(i, j, k, n, -p, -s) for k, (s, n, _) in enumerate(hard, 1)]
    return sorted(out)


def mined(spark, rows, every):
    table = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, H.hard_negatives(table, F.col("vec_id") % every == 0).collect()))


@pytest.mark.parametrize("scale", [0.2, 300.0, 50_000.0])
def test_equals_a_full_search(spark, monkeypatch, scale):
    monkeypatch.setattr(H, "SMALL_BLOCK", 90)
    draw = np.random.default_rng(3)
    # Few distinct values, so many scores are equal.
    vectors = np.round(draw.normal(size=(400, 6)), 0) * scale
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, draw.integers(0, 4, 400), strict=True))]
    want = full_search([(i, np.float32(v), label) for i, v, label in rows], 20)
    assert want and mined(spark, rows, 20) == want


def test_many_equal_vectors(spark, monkeypatch):
    monkeypatch.setattr(H, "SMALL_BLOCK", 64)
    rows = [(i, [0.5, 0.25] if i % 3 else [0.25, 0.25], i % 2) for i in range(300)]
    assert mined(spark, rows, 50) == full_search(rows, 50)


def test_reading_stops_early_where_few_rows_stand_out():
    draw = np.random.default_rng(4)
    values = draw.integers(-20, 20, size=(5000, 8)).astype(np.float32)
    values[:20] += 200
    lists = H.SortedLists(np.arange(5000), np.zeros(5000, dtype=int), values)
    scored = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, np.ndarray):
                scored.append(len(key))
            return np.asarray(self)[key]

    anchor = np.ones(8, dtype=np.float32)
    want = np.lexsort((np.arange(5000), -(values @ anchor)))[:5]
    lists.values = values.view(Counted)
    (found, _), = lists.search(anchor, lists.thresholds(anchor[None])[0], [(-(1 << 62), 1 << 62)], 5, np.zeros(5000, dtype=bool))
    assert found.tolist() == want.tolist() and sum(scored) < 500


def test_odd_vectors(spark):
    good = [(i, [float(i % 5), 1.0, float(i % 3)], i % 2) for i in range(1, 40)]
    odd = [(100, None, 1), (101, [1.0, None, 1.0], 0), (102, [1.0, float("nan"), 1.0], 0), (103, [float("inf"), 1.0, 1.0], 1), (104, [9.0, 9.0, 9.0], None), (None, [9.0, 9.0, 9.0], 1)]
    # Shorter vectors count as if zeros followed; of repeated ids, the smallest label and vector stay.
    repeated = [(10, good[9][1], good[9][2]), (20, [90.0, 1.0, 1.0], 1)]
    short = [(200, [4.0], 1), (201, [], 0)]
    want = full_search([*good, (200, [4.0, 0.0, 0.0], 1), (201, [0.0, 0.0, 0.0], 0)], 10)
    assert want and mined(spark, [*good, *odd, *repeated, *short], 10) == want


def test_nothing_to_find(spark):
    assert mined(spark, [], 50) == []
    assert mined(spark, [(0, [1.0], 1), (1, [1.0], 1)], 50) == []
    assert mined(spark, [(0, [], 1), (1, [], 1), (2, [], 0)], 1) == full_search([(0, [], 1), (1, [], 1), (2, [], 0)], 1)

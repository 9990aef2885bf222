"""The best products for each user against multiplying every user with every item."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from agora.functions import products


@pytest.mark.parametrize("block", [7, 4096])
def test_best_products_equal_a_full_search(spark, monkeypatch, block):
    monkeypatch.setattr(products, "USERS_PER_BLOCK", block)
    monkeypatch.setattr(products, "ITEMS_PER_PART", 10 * block)
    rng = np.random.default_rng(5)
    users, items = rng.gamma(0.5, size=(120, 4)).astype(np.float32), rng.gamma(0.3, size=(900, 4)).astype(np.float32)
    # One user has seen most items, and some users fit few items or none but by their id.
    items[:, 3] = 0
    users[:5] = [0, 0, 0, 1]
    items[100:400] = items[100]
    seen = [sorted(rng.choice(900, 700 if u == 60 else u % 9, replace=False).tolist()) for u in range(120)]
    asked = spark.createDataFrame([(u, users[u].tolist(), seen[u]) for u in range(120)], "user long, vector array<float>, seen array<long>")
    offered = spark.createDataFrame([(i, items[i].tolist()) for i in range(900)], "item long, vector array<float>")
    got = {}
    for r in products.best_products(asked, offered, 6).orderBy("user", "rank").collect():
        got.setdefault(r["user"], []).append((r["item"], r["score"]))
    for u in range(120):
        scores = items @ users[u]
        scores[seen[u]] = -1
        assert [i for i, _ in got[u]][:1] == [int(np.argmax(scores))] or np.isclose(got[u][0][1], scores.max())
        assert np.allclose([s for _, s in got[u]], np.sort(scores)[::-1][:6], rtol=1e-4)
        assert not {i for i, _ in got[u]} & set(seen[u])
    assert [i for i, _ in got[0]] == list(range(6))


def test_few_items_are_chosen_from(spark):
    """A cell's users are multiplied with a small share of the items."""
    rng = np.random.default_rng(6)
    vectors = rng.pareto(1.5, size=(20_000, 1)) * rng.dirichlet([1, 1, 1, 1], 20_000)
    cells = products.pd.DataFrame({"cell": ["a"], "high": [[0.3, 0.3, 0.3, 0.3]], "low": [[0.25, 0.25, 0.2, 0.2]], "needs": [16], "zero": [[0.0] * 4]})
    items = spark.createDataFrame(products.pd.DataFrame({"item": range(20_000), "vector": vectors.tolist()}), "item long, vector array<float>")
    lowest = items.mapInPandas(products._lowest_products(cells), "cell string, product float")
    cells["least"] = lowest.orderBy(F.desc("product")).limit(16).collect()[-1]["product"]
    assert 16 <= items.mapInPandas(products._choices(cells), "cell string, item long, vector array<float>").count() < 100

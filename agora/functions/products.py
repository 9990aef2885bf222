"""The items with the highest products for each user, without multiplying every user with every item.

Users whose vectors point in nearly the same direction share a cell.  The
lowest and highest shares of a cell's users give each item a lowest and a
highest product that it can have with any of them.  An item whose highest
product is below the lowest products of enough others is nobody's choice in
that cell.  The few items left are multiplied with the cell's users, so the
result is exact.  The number of cells does not grow with the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.lineage import cut

# Steps that a share of a user's vector is divided into.
STEPS = 16

# Users and items that a task multiplies with each other at most, give or take chance.
USERS_PER_BLOCK = 4096
ITEMS_PER_PART = 50_000

# Products held at once, and room for rounding of 32-bit products.
PRODUCTS = 4_000_000
SLACK = 1e-5


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float32)


def _lowest_products(cells: pd.DataFrame):
    """For items (item, vector): the highest of their lowest products in each cell, as many as the cell needs."""
    low, needs = _matrix(cells["low"]), cells["needs"].to_numpy()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [np.empty(0, np.float32) for _ in needs]
        least = np.full(len(needs), -1, np.float32)
        for batch in batches:
            vectors = _matrix(batch["vector"])
            for c, n in enumerate(needs):
                products = vectors @ low[c]
                products = products[products > least[c]]
                if len(products):
                    found = np.concatenate([best[c], products])
                    if len(found) >= n:
                        found = np.partition(found, len(found) - n)[-n:]
                        least[c] = found.min()
                    best[c] = found
        for c, found in zip(cells["cell"], best, strict=True):
            if len(found):
                yield pd.DataFrame({"cell": c, "product": found})

    return run


def _choices(cells: pd.DataFrame):
    """For items (item, vector): those that some user of a cell may choose, with the cell."""
    high, least, needs = _matrix(cells["high"]), cells["least"].to_numpy() * (1 - SLACK), cells["needs"].to_numpy()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nothing = [np.empty(0, np.int64) for _ in needs]
        for batch in batches:
            vectors, items = _matrix(batch["vector"]), batch["item"].to_numpy()
            chosen = []
            for c in range(len(needs)):
                products = vectors @ high[c]
                fits = (products >= least[c]) & (products > 0)
                chosen.append(np.nonzero(fits)[0])
                if least[c] <= 0:
                    # These are equal for all users of the cell, so the lowest ids come first.
                    nothing[c] = np.sort(np.concatenate([nothing[c], items[products <= 0]]))[: needs[c]]
            rows = np.concatenate(chosen)
            names = np.repeat(cells["cell"].to_numpy(), [len(c) for c in chosen])
            yield pd.DataFrame({"cell": names, "item": items[rows], "vector": batch["vector"].to_numpy()[rows]})
        for cell, items, vector in zip(cells["cell"], nothing, cells["zero"], strict=True):
            if len(items):
                yield pd.DataFrame({"cell": cell, "item": items, "vector": [vector] * len(items)})

    return run


def _best_of_block(k: int):
    """The k items with the highest products for each user of a block, without those in the user's list ``seen``."""

    def run(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"user": np.empty(0, np.int64), "item": np.empty(0, np.int64), "score": np.empty(0, np.float64)})]
        if users.empty or items.empty:
            return out[0]
        items = items.sort_values("item")
        ids, vectors = items["item"].to_numpy(), _matrix(items["vector"])
        step = max(1, PRODUCTS // len(ids))
        for start in range(0, len(users), step):
            some = users.iloc[start : start + step]
            products = _matrix(some["vector"]) @ vectors.T
            seen = np.concatenate(some["seen"].tolist()).astype(np.int64)
            rows = np.repeat(np.arange(len(some)), some["seen"].map(len))
            places = np.minimum(np.searchsorted(ids, seen), len(ids) - 1)
            known = ids[places] == seen
            products[rows[known], places[known]] = -1
            enough = min(k, len(ids))
            least = np.partition(products, len(ids) - enough, axis=1)[:, len(ids) - enough]
            row, place = np.nonzero((products >= least[:, None]) & (products >= 0))
            score = products[row, place]
            order = np.lexsort((place, -score, row))
            row, place, score = row[order], place[order], score[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < k
            out.append(pd.DataFrame({"user": some["user"].to_numpy()[row[first]], "item": ids[place[first]], "score": score[first].astype(np.float64)}))
        return pd.concat(out)

    return run


def best_products(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(user, rank, item, score): the k items with the highest products for each user, ties to the lower item.

    ``users`` has user, vector and seen, a list of items to leave out;
    ``items`` has item and vector.  No vector has negative numbers, and those
    of users are not all zero.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x)
    shares = F.transform("vector", lambda x: x / length)
    # A user may have seen the best ones, so a cell needs that many more.
    needs = F.pow(F.lit(4), F.ceil(F.log(4.0, F.size("seen") + k))).cast("long")
    cell = F.concat_ws(" ", needs, F.transform("shares", lambda x: F.floor(x * STEPS).cast("string")))
    users = cut(users.withColumn("shares", shares).withColumn("needs", needs).withColumn("cell", cell))
    first = users.select(F.size("vector").alias("n")).first()
    if first is None:
        return users.select("user", F.lit(0).alias("rank"), F.col("user").alias("item"), F.lit(0.0).alias("score"))
    bounds = [f(F.col("shares")[i]) for f in (F.min, F.max) for i in range(first["n"])]
    found = users.groupBy("cell").agg(F.max("needs").alias("needs"), F.count("*").alias("n"), F.array(*bounds[: first["n"]]).alias("low"), F.array(*bounds[first["n"] :]).alias("high"))
    # Cells are as many as there are ways to divide a vector into steps, at most.
    cells = found.toPandas()
    cells["zero"] = [[0.0] * first["n"]] * len(cells)

    items = cut(items.select("item", "vector"))
    lowest = items.mapInPandas(_lowest_products(cells), "cell string, product float")
    order = Window.partitionBy("cell").orderBy(F.desc("product"))
    needed = F.broadcast(found.select("cell", "needs"))
    least = lowest.join(needed, "cell").withColumn("place", F.row_number().over(order)).where("place = needs").select("cell", "product").toPandas()
    cells["least"] = cells["cell"].map(dict(zip(least["cell"], least["product"], strict=True))).fillna(0.0)
    choices = cut(items.mapInPandas(_choices(cells), "cell string, item long, vector array<float>"))

    sizes = choices.groupBy("cell").agg(F.ceil(F.count("*") / ITEMS_PER_PART).alias("parts"))
    sizes = F.broadcast(cut(found.select("cell", F.ceil(F.col("n") / USERS_PER_BLOCK).alias("blocks")).join(sizes, "cell")))
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    dealt_users = users.join(sizes, "cell").select("cell", F.pmod(F.xxhash64("user"), "blocks").alias("block"), numbers("parts").alias("part"), "user", "vector", "seen")
    dealt_items = choices.join(sizes, "cell").select("cell", numbers("blocks").alias("block"), F.pmod(F.xxhash64("item"), "parts").alias("part"), "item", "vector")
    keys = ["cell", "block", "part"]
    best = dealt_users.groupBy(*keys).cogroup(dealt_items.groupBy(*keys)).applyInPandas(_best_of_block(k), "user long, item long, score double")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item")))
    return ranked.where(F.col("rank") <= k).select("user", "rank", "item", "score")

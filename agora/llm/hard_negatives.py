"""Hard negatives for training an embedding model, by Fagin's threshold algorithm.

For each anchor, the nearest rows of its own label are its positives.  A hard
negative has another label and scores somewhat less than a positive.

All rows are dealt into blocks.  A block keeps one list of its rows for each
dimension, sorted by value.  An anchor reads each list from the end that suits
the sign of its own component, and scores every row that turns up.  A row that
has not turned up cannot score more than the anchor with the last values read
from all lists.  Reading stops once that falls below the last score wanted.
The best of all blocks are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.groups import stored

SCALE = 256

# Rows in a block: few enough to give every task some blocks, and at most what a task can hold.
SMALL_BLOCK, LARGE_BLOCK = 4096, 1 << 17

# The lists are read in stretches that end at these depths: 16, and always a quarter more.
DEPTHS = np.unique((16 * 1.25 ** np.arange(150)).astype(np.int64))

FOUND = "anchor_id long, window long, id long, score long"
WINDOWS = "array<struct<window: long, least: long, most: long>>"


class SortedLists:
    """Rows with a sorted list for each dimension; ``values`` has a line for each row."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        self.ids, self.labels, self.values = ids, labels, values
        self.order = np.ascontiguousarray(np.argsort(values, axis=0).T)
        self.depths = np.append(DEPTHS[DEPTHS < len(ids)], len(ids))
        self.dims = np.arange(values.shape[1])
        self.lowest = values[self.order[:, self.depths - 1], self.dims[:, None]]
        self.highest = values[self.order[:, len(ids) - self.depths], self.dims[:, None]]

    def thresholds(self, anchors: np.ndarray) -> np.ndarray:
        """For each anchor and depth, the most that a row can score that is in no list up to there."""
        # Values of different rows come together here, so the sums are larger than any score.
        exact = np.promote_types(self.values.dtype, np.float64) if self.values.dtype.kind == "f" else np.int64
        return np.maximum(anchors, 0).astype(exact) @ self.highest.astype(exact) + np.minimum(anchors, 0).astype(exact) @ self.lowest.astype(exact)

    def search(self, anchor: np.ndarray, threshold: np.ndarray, windows: Sequence[tuple[int, int]], wanted: int, barred: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (least, most), ids and scores of the ``wanted`` best rows in it, without ``barred`` ones."""
        last, n = len(self.depths) - 1, len(self.ids)
        up, down = self.dims[anchor > 0], self.dims[anchor < 0]
        seen = np.zeros(n, dtype=bool)
        rows, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=self.values.dtype)
        least, most = min(w[0] for w in windows), max(w[1] for w in windows)
        # No window can be settled before the threshold is below its upper end.
        level, depth = min(w[1] for w in windows), 0
        at = min(int(np.searchsorted(-threshold, -level, side="right")), last)
        while True:
            before, until = seen.copy(), int(self.depths[at])
            if at == last:
                seen[:] = True
            else:
                seen[self.order[up, n - until : n - depth]] = True
                seen[self.order[down, depth:until]] = True
            new = np.flatnonzero(seen & ~before & ~barred)
            score = self.values[new] @ anchor
            fits = (score >= least) & (score <= most)
            rows, scores, depth = np.concatenate([rows, new[fits]]), np.concatenate([scores, score[fits]]), until

            best, levels = [], []
            for low, high in windows:
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                if len(inside) > wanted:
                    worst = np.partition(scores[inside], len(inside) - wanted)[len(inside) - wanted]
                    inside = inside[scores[inside] >= worst]
                best.append(inside)
                levels.append(scores[inside].min() if len(inside) >= wanted else low)
            # The threshold falls from depth to depth; this is the first at which it is below all last scores.
            enough = int(np.searchsorted(-threshold, -min(levels), side="right"))
            if at == last or at >= enough:
                first = [b[np.lexsort((self.ids[rows[b]], -scores[b]))[:wanted]] for b in best]
                return [(self.ids[rows[b]], scores[b]) for b in first]
            at = min(enough, last, at + 4)


def _matrix(batch: pa.RecordBatch, kind: np.dtype) -> np.ndarray:
    return batch.column("values").flatten().to_numpy().reshape(batch.num_rows, -1).astype(kind)


def best_in_blocks(blocks: DataFrame, anchors: DataFrame, n_blocks: int, wanted: int, same_label: bool, kind: np.dtype) -> DataFrame:
    """The best rows for each anchor and window: anchor_id, window, id, score.

    ``blocks`` has block, id, label and values; ``anchors`` has id, label,
    values and windows (a number, the least and the most score).  ``same_label`` looks for other rows of the anchor's
    label, and otherwise for rows of other labels.  All anchors meet every
    block.  A task reads a block's rows first, and then anchors in batches.
    """
    def answers(lists: dict[int | None, SortedLists], block: list[pa.RecordBatch], anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if None not in lists:
            ids, labels = (np.concatenate([b.column(c).to_numpy() for b in block]) for c in ("id", "label"))
            lists[None] = SortedLists(ids, labels, np.concatenate([_matrix(b, kind) for b in block]))
        whole, values, out = lists[None], _matrix(anchors, kind), []
        labels, ids = anchors.column("label").to_numpy(), anchors.column("id").to_numpy()
        windows = anchors.column("windows").to_pylist()
        for label in np.unique(labels).tolist():
            if same_label and label not in lists:
                of_label = whole.labels == label
                lists[label] = SortedLists(whole.ids[of_label], whole.labels[of_label], whole.values[of_label]) if of_label.any() else None
            searched = lists[label if same_label else None]
            if searched is None:
                continue
            places = np.flatnonzero(labels == label)
            other = searched.labels == label
            for i, threshold in zip(places.tolist(), searched.thresholds(values[places]), strict=True):
                barred = searched.ids == ids[i] if same_label else other
                limits = [(w["least"], w["most"]) for w in windows[i]]
                for window, (found, scores) in zip(windows[i], searched.search(values[i], threshold, limits, wanted, barred), strict=True):
                    out.append((np.full(len(found), ids[i]), np.full(len(found), window["window"]), found, scores.astype(np.int64)))
        if out:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], names=["anchor_id", "window", "id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block, lists = None, [], {}
        for batch in batches:
            keys = batch.column("block").to_numpy() * 2 + batch.column("is_anchor").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for part in (batch.slice(s, e - s) for s, e in zip(cuts[:-1], cuts[1:], strict=True) if e > s):
                if part.column("block")[0].as_py() != number:
                    number, block, lists = part.column("block")[0].as_py(), [], {}
                if not part.column("is_anchor")[0].as_py():
                    block.append(part)
                elif block:
                    yield from answers(lists, block, part)

    rows = blocks.select("block", F.lit(False).alias("is_anchor"), "id", "label", "values", F.lit(None).cast(WINDOWS).alias("windows"))
    spread = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), F.lit(True).alias("is_anchor"), "id", "label", "values", "windows")
    return rows.unionByName(spread).repartitionById(n_blocks, F.col("block")).sortWithinPartitions("block", "is_anchor").mapInArrow(search, FOUND)


def _first(found: DataFrame, wanted: int) -> DataFrame:
    """The ``wanted`` best of each anchor and window over all blocks, higher scores first, then smaller ids."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def usable_vectors(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Rows that take part: id, label, is_anchor and whole-number values.

    Rows with a null id or label, a null vector or a component that is null or
    not finite take no part.  Of several rows with one id, the one with the
    smallest label and then the smallest vector does.  Shorter vectors count
    as if zeros followed.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"), is_anchor.alias("is_anchor"))
    rows = rows.where("id is not null and label is not null and embedding is not null").where(finite)
    length = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    # A score of vectors within this limit fits in 64 bits.
    limit = isqrt((1 << 62) // max(length, 1))
    whole = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x * SCALE), F.lit(limit)), F.lit(-limit)))
    padded = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(max(length, 1)) - F.size("embedding")))
    one = rows.select("id", F.struct("label", padded.alias("values"), F.coalesce("is_anchor", F.lit(False)).alias("is_anchor")).alias("row"))
    return one.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """Hard negatives of ``vectors`` (vec_id, embedding, label) for the rows where ``is_anchor`` holds.

    Components are scaled by 256 and rounded down; a score is the inner product
    with the anchor.  Positives are the ``n_positives`` best other rows of the
    anchor's label.  Negatives are the ``n_negatives`` best rows of other labels
    that score from ``least`` to ``most`` percent of the positive.  Equal scores
    go by id.  Anchors and positives without such rows, and empty tables, give no rows.
    """
    rows = stored(usable_vectors(vectors, is_anchor), "vectors")
    size = rows.agg(F.count("*").alias("n"), F.max(F.aggregate("values", F.lit(0.0), lambda a, x: a + x.cast("double") * x)).alias("square")).first()
    block_rows = min(max(size["n"] // 256, SMALL_BLOCK), LARGE_BLOCK)
    n_blocks = max(1, -(-size["n"] // block_rows))
    # These types hold every sum of products exactly.
    square = size["square"] or 0
    kind = np.dtype("float32" if square < 1 << 24 else "float64" if square < 1 << 40 else "int64")
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
    anchors = rows.where("is_anchor").drop("is_anchor")

    any_score = F.expr(f"array(named_struct('window', 0L, 'least', {-(1 << 62)}L, 'most', {1 << 62}L))")
    near = _first(best_in_blocks(blocks, anchors.withColumn("windows", any_score), n_blocks, n_positives, True, kind), n_positives)
    positives = stored(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # A share of a score below zero is larger than a larger share, so only scores from zero on leave a window.
    window = F.struct(F.col("positive_score").alias("window"), F.expr(f"({least} * positive_score + 99) div 100").alias("least"), F.expr(f"{most} * positive_score div 100").alias("most"))
    windows = positives.where("positive_score >= 0").select(F.col("anchor_id").alias("id"), window.alias("window")).where("window.least <= window.most")
    searched = anchors.join(windows.groupBy("id").agg(F.collect_set("window").alias("windows")), "id")
    found = _first(best_in_blocks(blocks, searched, n_blocks, n_negatives, False, kind), n_negatives).withColumnRenamed("window", "positive_score")
    return positives.join(found, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

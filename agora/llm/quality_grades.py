"""Expected quality grades by ordinal cumulative-link regression on hashed text features.

One weight vector serves all grades; ordered thresholds turn a text's score
into the probability of each grade or better.  The model is fitted on a
bounded sample of rated documents and is itself of fixed size.  It then grades
every document in one pass.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.text import slices, utf8

FEATURE_BITS = 18
SAMPLE_DOCS = 12_000

# Words that a Python worker remembers the features of.
REMEMBERED = 150_000

MARKS = b".,;:!?\"'()[]"

_SHAPES = [(re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[0-9]+"), b"0")]


class _Features(dict):
    """Feature numbers of words: one for the word in lower case without marks around it, one for its first letters, one for its shape."""

    def __missing__(self, word: bytes) -> tuple[int, int, int]:
        shape = word
        for pattern, letter in _SHAPES:
            shape = pattern.sub(letter, shape)
        mask = (1 << FEATURE_BITS) - 1
        plain = word.lower().strip(MARKS) or word
        found = zlib.crc32(plain) & mask, zlib.crc32(plain[:4] + b"\x00") & mask, zlib.crc32(b"\x00" + shape) & mask
        if len(self) < REMEMBERED:
            self[word] = found
        return found


_features = _Features()


def features(text: bytes) -> set[int]:
    """Numbers of the distinct words, word beginnings and word shapes of a text, and of its length and variety in steps."""
    words = text.split()
    distinct = set(words)
    found = {i for numbers in map(_features.__getitem__, distinct) for i in numbers}
    steps = (len(words).bit_length(), 10 * len(distinct) // max(1, len(words)))
    return found | {zlib.crc32(b"\x01%d %d" % s) & (1 << FEATURE_BITS) - 1 for s in enumerate(steps)}


@dataclass
class GradeModel:
    """P(grade > k) = sigmoid(score - thresholds[k]); thresholds ascend."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the probability of a grade above 0, above 1, and so on."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(rows: list[np.ndarray], grades: np.ndarray, n_grades: int, passes: int = 30, batch: int = 256, rate: float = 0.1, decay: float = 1e-4, least_docs: int = 10) -> GradeModel:
    """Maximum likelihood by AdaGrad over feature sets and their grades (0 to n_grades - 1).

    Features of fewer than ``least_docs`` texts have no weight: they would
    explain single texts instead of what these have in common.
    """
    if len(rows):
        common = np.bincount(np.concatenate(rows), minlength=1 << FEATURE_BITS) >= min(least_docs, 1 + len(rows) // 20)
        rows = [r[common[r]] for r in rows]
    below = np.array([(np.sum(grades < k) + 1) / (len(grades) + 2) for k in range(1, n_grades)])
    thresholds = np.log(below / (1 - below))
    weights = np.zeros(1 << FEATURE_BITS)
    seen, seen_t = np.full(len(weights), 1e-6), np.full(len(thresholds), 1e-6)
    sizes = np.array([len(r) for r in rows])
    draw = np.random.default_rng(0)
    for _ in range(passes if len(rows) else 0):
        order = draw.permutation(len(rows))
        for start in range(0, len(rows), batch):
            at = order[start : start + batch]
            flat, doc = np.concatenate([rows[i] for i in at]), np.repeat(np.arange(len(at)), sizes[at])
            score = np.bincount(doc, weights[flat], minlength=len(at))
            y, edges = grades[at], np.concatenate([[-np.inf], thresholds, [np.inf]])
            upper, lower = _sigmoid(edges[y + 1] - score), _sigmoid(edges[y] - score)
            slope = (upper + lower - 1) / len(at)
            used, place = np.unique(flat, return_inverse=True)
            step = np.bincount(place, slope[doc]) - decay * weights[used]
            seen[used] += step**2
            weights[used] += rate * step / np.sqrt(seen[used])
            chance = np.maximum(upper - lower, 1e-12)
            up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
            step = np.array([np.sum(up[y == k]) - np.sum(down[y == k + 1]) for k in range(len(thresholds))]) / len(at)
            seen_t += step**2
            thresholds = np.maximum.accumulate(thresholds + rate * step / np.sqrt(seen_t))
    return GradeModel(weights.astype(np.float32), thresholds)


def rated_grades(labels: DataFrame) -> DataFrame:
    """Grades from ``labels`` (doc_id, quality, toxic): 0 toxic, 1 poor, 2 good; rows without either label are left out."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select(F.col("doc_id").cast("long").alias("doc_id"), grade.alias("grade")).where("doc_id is not null and grade is not null")


def train(docs: DataFrame, grades: DataFrame, n_grades: int = 3, sample: int = SAMPLE_DOCS) -> GradeModel:
    """Fit on at most ``sample`` rated documents, chosen by a hash of their id.

    Without rated documents the model grades every text alike.
    """
    chosen = grades.orderBy(F.xxhash64("doc_id"), "grade").limit(sample)
    rated = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            packed = [np.sort(np.fromiter(features(t), np.int32)).tobytes() for t in utf8(batch.column("text"))]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "grade": batch.column("grade"), "features": pa.array(packed, pa.binary())})

    rows = rated.mapInArrow(extract, "doc_id long, grade int, features binary").toArrow().sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    return fit([np.frombuffer(f, np.int32) for f in rows.column("features").to_pylist()], rows.column("grade").to_numpy().astype(int), n_grades)


def grade(docs: DataFrame, model: GradeModel, least_good: float = 0.5) -> DataFrame:
    """Add expected_grade, p_good (the best grade's probability) and kept (p_good of ``least_good`` or more) to ``docs``.

    Null and empty texts are graded as texts without words.  Columns of
    ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<expected_grade:double,p_good:double>")
    def graded(texts: pd.Series) -> pd.DataFrame:
        fitted = shared.value
        scores = [float(fitted.weights[np.fromiter(features((t or "").encode()), np.int64)].sum()) for t in texts]
        tails = fitted.tails(np.array(scores, dtype=float))
        return pd.DataFrame({"expected_grade": tails.sum(axis=1), "p_good": tails[:, -1]})

    out = docs.withColumn("_graded", graded(F.col("text").cast("string")))
    return out.withColumns({"expected_grade": F.col("_graded.expected_grade"), "p_good": F.col("_graded.p_good"), "kept": F.col("_graded.p_good") >= least_good}).drop("_graded")


def graded_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` and grade every document: doc_id, expected_grade, p_good and kept."""
    return grade(docs.select("doc_id", "text"), train(docs, rated_grades(labels))).drop("text")

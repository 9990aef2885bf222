"""Benchmark passages in documents, found in spite of edits.

A passage counts as leaked if few of its words were inserted, deleted or
replaced.  To find such places without comparing every passage with every
window of text, both are embedded by random walks (CGK): at each step a walk
notes the word it stands on, and a random bit drawn for this word and step
says whether it moves on.  After an edit, two walks soon fall into step again,
so word sequences at a small edit distance agree in most places.  Sampling a
few places and looking them up is then a search by Hamming distance.  Walks
are repeated until a leak is missed with a small chance.  A walk sees about half
of a passage, so walks start from both ends: wherever edits crowd, one half holds
no more than its share of them.  Every place found is verified by its exact edit
distance.

Windows are embedded only where enough pairs of neighbouring words occur in
some passage.  Edits destroy two such pairs each, so this loses nothing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.text import n_words
from agora.llm.words import hash_words, mixed, runs_of

LEAST_WORDS = 5
SAMPLED = 3
AGREEMENT = 0.5
MISSED = 1e-3
BLOCK_ITEMS = 20_000

LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("first_word", pa.int64()), ("n_words", pa.int64())]))


def edit_distances(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For every end in ``text``, the edits between ``item`` and the nearest stretch of text that ends there."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for i, word in enumerate(item):
        best = np.empty_like(row)
        best[0] = i + 1
        best[1:] = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(best - steps) + steps
    return row


def nearest(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Edit distance, start and end of the stretch of ``text`` that is nearest to ``item``."""
    ends = edit_distances(item, text)
    end = int(ends.argmin())
    back = edit_distances(item[::-1], text[:end][::-1])
    return int(ends[end]), end - int(np.flatnonzero(back == ends[end])[0]), end


def walks(words: np.ndarray, starts: np.ndarray, n_steps: int, n_walks: int) -> np.ndarray:
    """Keys of random walks from each start in ``words``, by walk and start: each joins the words of a few sampled steps."""
    draw = np.random.default_rng(n_steps)
    sampled = np.array([draw.choice(n_steps, SAMPLED, replace=False) for _ in range(n_walks)])
    keys = np.repeat(np.arange(n_walks, dtype=np.uint64)[:, None], len(starts), axis=1)
    seeds = mixed(np.arange(n_walks, dtype=np.uint64) + np.uint64(n_steps << 20))[:, None]
    at = np.repeat(starts[None, :], n_walks, axis=0)
    last = len(words) - 1
    for step in range(n_steps):
        here = words[np.minimum(at, last)]
        noted = (sampled == step).any(axis=1)
        keys[noted] = mixed(keys[noted] * np.uint64(31) + here[noted])
        at += (mixed(here ^ (seeds + np.uint64(step))) & np.uint64(1)).astype(np.int64)
    return keys


@dataclass
class _Class:
    """Passages of similar length, and where their walks lead: keys in order and the passage of each, forwards and backwards."""

    least: int
    most: int
    ways: list[tuple[np.ndarray, np.ndarray]]


class LeakFinder:
    """Finds passages (``ids`` and ``texts``) in other texts, with at most ``1 - similarity`` of their words edited."""

    def __init__(self, ids: list[int | None], texts: list[bytes], similarity: float = 0.8, missed: float = MISSED):
        self.share, self.ids = 1 - similarity, ids
        self.n_walks = math.ceil(math.log(missed) / math.log(1 - AGREEMENT**SAMPLED))
        words = hash_words(texts)
        self.words = [words.hashes[a:b] for a, b in zip(words.starts[:-1], words.starts[1:], strict=True)]
        by_length = defaultdict(list)
        # Passages too short for an edit: the hash of each, in order, and the passage.
        self.short = []
        for n in range(1, LEAST_WORDS):
            members = np.array([i for i, w in enumerate(self.words) if len(w) == n], dtype=np.int64)
            if len(members):
                keys = np.array([runs_of(self.words[i], n)[0] for i in members], dtype=np.uint64)
                order = np.argsort(keys, kind="stable")
                self.short.append((n, keys[order], members[order]))
        for i, w in enumerate(self.words):
            if len(w) >= LEAST_WORDS:
                by_length[int(2 * math.log2(len(w) / LEAST_WORDS) + 1e-9)].append(i)
        self.pairs = np.unique(np.concatenate([runs_of(w, 2) for w in self.words] or [np.zeros(0, np.uint64)]))
        self.classes = []
        for _, members in sorted(by_length.items()):
            sizes = [len(self.words[i]) for i in members]
            ways = []
            for way in (1, -1):
                keys = np.concatenate([walks(self.words[i][::way], np.zeros(1, np.int64), min(sizes), self.n_walks)[:, 0] for i in members])
                order = np.argsort(keys, kind="stable")
                ways.append((keys[order], np.repeat(members, self.n_walks)[order]))
            self.classes.append(_Class(min(sizes), max(sizes), ways))

    def edits(self, n_words: int) -> int:
        return int(self.share * n_words + 1e-9)

    def find(self, texts: list[bytes]) -> list[list[dict]]:
        """The leaks in each text: item_id, distance, first_word and n_words of the place."""
        out: list[list[dict]] = [[] for _ in texts]
        found = hash_words(texts)
        words = found.hashes
        for n, keys, members in self.short:
            self._find_short(n, keys, members, words, found.starts, out)
        if not len(self.pairs) or not len(words):
            return out
        pairs = runs_of(words, 2)
        known = self.pairs[np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)] == pairs
        before = np.concatenate([[0], np.cumsum(known)])
        for c in self.classes:
            reach = c.most + self.edits(c.most)
            need = max(1, min(n - 1 - 2 * self.edits(n) for n in range(c.least, c.most + 1)))
            places = np.arange(len(known))
            forwards = np.flatnonzero(before[np.minimum(places + reach, len(known))] - before[:-1] >= need)
            # Backwards, a walk starts at the last word of a window.
            backwards = np.flatnonzero(before[1:] - before[np.maximum(places + 1 - reach, 0)] >= need) + 1
            hits = set()
            for item, start in self._met(words, forwards, c.least, *c.ways[0]):
                hits.add((item, start))
            for item, start in self._met(words[::-1], len(words) - 1 - backwards, c.least, *c.ways[1]):
                end = len(words) - start
                first = int(found.starts[np.searchsorted(found.starts, end - 1, side="right") - 1])
                hits.add((item, max(first, end - len(self.words[item]))))
            self._verify(sorted(hits), words, found.starts, out)
        return out

    def _find_short(self, n: int, keys: np.ndarray, members: np.ndarray, words: np.ndarray, texts: np.ndarray, out: list[list[dict]]) -> None:
        """Add every place where a passage of ``n`` words stands unchanged."""
        runs = runs_of(words, n)
        low, high = np.searchsorted(keys, runs, "left"), np.searchsorted(keys, runs, "right")
        for start in np.flatnonzero(high > low).tolist():
            doc = int(np.searchsorted(texts, start, side="right")) - 1
            if start + n <= texts[doc + 1]:
                out[doc] += [{"item_id": self.ids[i], "distance": 0, "first_word": start - int(texts[doc]), "n_words": n} for i in members[low[start] : high[start]].tolist()]

    def _met(self, words: np.ndarray, starts: np.ndarray, n_steps: int, known: np.ndarray, items: np.ndarray) -> Iterator[tuple[int, int]]:
        """Passages and the ``starts`` in ``words`` from where a walk leads to the same key."""
        for some in np.array_split(starts, len(starts) // 4096 + 1):
            keys = walks(words, some, n_steps, self.n_walks)
            low, high = np.searchsorted(known, keys, "left"), np.searchsorted(known, keys, "right")
            for walk, start in zip(*np.nonzero(high > low), strict=True):
                for item in set(items[low[walk, start] : high[walk, start]].tolist()):
                    yield int(item), int(some[start])

    def _verify(self, hits: list[tuple[int, int]], words: np.ndarray, texts: np.ndarray, out: list[list[dict]]) -> None:
        """Join hits of an item that lie close together, and keep places within the allowed edits."""
        done = (-1, -1, 0)
        for k, (item, start) in enumerate(hits):
            doc = int(np.searchsorted(texts, start, side="right")) - 1
            if done[:2] == (item, doc) and start < done[2]:
                continue
            wanted = self.words[item]
            allowed = self.edits(len(wanted))
            last = start
            for other, later in hits[k + 1 :]:
                if other != item or later > last + len(wanted) or later >= texts[doc + 1]:
                    break
                last = later
            low, high = max(start - allowed, texts[doc]), min(last + len(wanted) + allowed, texts[doc + 1])
            distance, a, b = nearest(wanted, words[low:high])
            if distance <= allowed:
                out[doc].append({"item_id": self.ids[item], "distance": distance, "first_word": int(low - texts[doc]) + a, "n_words": b - a})
            done = (item, doc, last + 1)


def leaks_in(text: Column, finder: LeakFinder, docs: DataFrame) -> Column:
    """The leaks in a text column, as an array of structs."""
    shared = docs.sparkSession.sparkContext.broadcast(finder)

    @F.arrow_udf("array<struct<item_id:long,distance:int,first_word:long,n_words:long>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [t or b"" for t in batch.cast(pa.binary()).to_pylist()]
            found, some, size = [], [], 0
            for t in texts:
                some.append(t)
                size += len(t)
                if size > 1 << 20:
                    found += shared.value.find(some)
                    some, size = [], 0
            yield pa.array(found + shared.value.find(some), LEAKS)

    return search(text.cast("string"))


def finders(benchmark: DataFrame, similarity: float = 0.8, missed: float = MISSED, least_words: int = 1) -> Iterator[LeakFinder]:
    """Finders for ``benchmark`` (item_id, text), each of about 20,000 items, so that any number of items can be searched in turn.

    Items of fewer than ``least_words`` words are left out.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where(n_words(F.col("text")) >= least_words)
    n_blocks = items.count() // BLOCK_ITEMS + 1
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).orderBy("item_id", "text").toArrow()
        yield LeakFinder(rows.column("item_id").to_pylist(), [t.encode() for t in rows.column("text").to_pylist()], similarity, missed)


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, missed: float = MISSED) -> DataFrame:
    """One row per benchmark passage found in a document: doc_id, item_id, distance, first_word and n_words.

    At most a fifth of a passage's words may be edited, so passages of fewer
    than five words must stand unchanged.  Null and empty texts match nothing.
    Repeated rows are reported each.  Places of a longer passage that lie close
    together are reported once, by the best of them.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    out = None
    for finder in finders(benchmark, similarity, missed):
        found = rows.select("doc_id", F.explode(leaks_in(F.col("text"), finder, docs)).alias("leak")).select("doc_id", "leak.*")
        out = found if out is None else out.unionByName(found)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, missed: float = MISSED, least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns.

    A few words in a row are found in many texts by chance, so passages of
    fewer than ``least_words`` words remove nothing.
    """
    for finder in finders(benchmark, similarity, missed, least_words):
        docs = docs.where(F.size(leaks_in(F.col("text"), finder, docs)) == 0)
    return docs

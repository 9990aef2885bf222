"""Language identification with one Bloom filter for all languages.

Every slot of the filter holds a bit for each language.  An n-gram of bytes
names a few slots, and the bits that are set in all of them are the languages
that use the n-gram.  A text belongs to the language that uses most of its
n-grams, once the expected false hits are taken off.

A language puts in the n-grams that make up at least ``RARE`` of all those in
its texts, so there are at most 1 / RARE of them, whatever the corpus holds.
The filter has a fixed number of slots and goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.text import slices, utf8
from agora.llm.words import mixed

GRAM = 5
RARE = 2e-5
SLOT_BITS = 19
PROBES = 3

# Bytes whose n-grams are looked up at once, so that a very long text takes no more memory than short ones.
STEP = 1 << 19

UNKNOWN = "und"
PREDICTIONS = "doc_id long, held_out boolean, lang_pred string, score double"


@dataclass
class Letters:
    """Lower-case words of texts in a row, one blank between words: ``data``, and where each text starts and ends in it."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Letters:
        # Marks belong to the letters before them; a text of marks alone has no letters.
        words = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}]+", " ")
        words = pc.if_else(pc.match_substring_regex(words, r"\p{L}"), pc.utf8_trim(words, " "), "")
        found = utf8(words)
        sizes = np.array([len(w) for w in found], dtype=np.int64)
        # A blank before and after each text; the line break keeps n-grams within texts.
        return cls(np.frombuffer(b"".join(b" %b \n" % w for w in found), dtype=np.uint8), np.concatenate([[0], np.cumsum(sizes + 3)]))

    @property
    def known(self) -> np.ndarray:
        """Which texts have letters."""
        return np.diff(self.bounds) > 3

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Hashed n-grams with their places in ``data``, a stretch of text at a time."""
        for start in range(0, max(0, len(self.data) - GRAM + 1), STEP):
            piece = self.data[start : start + STEP + GRAM - 1]
            count = len(piece) - GRAM + 1
            packed, whole = np.zeros(count, dtype=np.uint64), np.ones(count, dtype=bool)
            for i in range(GRAM):
                packed = (packed << np.uint64(8)) | piece[i : i + count]
                whole &= piece[i : i + count] != 10
            at = np.flatnonzero(whole)
            yield mixed(packed[at]), at + start


def gram_counts(docs: DataFrame) -> DataFrame:
    """How often each language (``lang``) has each hashed n-gram: lang, gram and n.  Tasks add up their own counts first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(lang: str) -> tuple[np.ndarray, np.ndarray]:
            grams, n = (np.concatenate(x) for x in zip(*held[lang], strict=True))
            distinct, place = np.unique(grams, return_inverse=True)
            return distinct, np.bincount(place, n).astype(np.int64)

        def rows(lang: str) -> pa.RecordBatch:
            grams, n = merged(lang)
            return pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()), "gram": pa.array(grams.view(np.int64)), "n": pa.array(n)})

        for batch in slices(batches, "text", 2 << 20):
            langs = batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                for grams, _ in Letters.of(batch.column("text").filter(pc.equal(langs, lang))).grams():
                    held.setdefault(lang, []).append(np.unique(grams, return_counts=True))
                if sum(len(g) for g, _ in held.get(lang, [])) > 1_000_000:
                    held[lang] = [merged(lang)]
            if sum(len(g) for parts in held.values() for g, _ in parts) > 4_000_000:
                yield from map(rows, held)
                held.clear()
        yield from map(rows, held)

    texts = docs.where("lang is not null and text is not null").select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class LanguageFilter:
    """``slots`` has a row for each slot and a bit for each of ``languages``, the most common one first."""

    languages: list[str]
    slots: np.ndarray

    def __post_init__(self):
        filled = np.array([np.mean((self.slots[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)) for i in range(len(self.languages))])
        self.false_share = np.minimum(filled**PROBES, 0.99)

    def users(self, grams: np.ndarray) -> np.ndarray:
        """The languages that use each n-gram, as bits."""
        mask = np.uint64((1 << SLOT_BITS) - 1)
        found = self.slots[(grams & mask).astype(np.int64)]
        for probe in range(1, PROBES):
            found = found & self.slots[((grams >> np.uint64(probe * SLOT_BITS)) & mask).astype(np.int64)]
        return found

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The share of each text's n-grams that each language uses, without false hits, and which texts have letters."""
        letters = Letters.of(texts)
        hits = np.zeros((len(texts), len(self.languages)))
        total = np.zeros(len(texts))
        for grams, at in letters.grams():
            if not len(grams):
                continue
            text = np.searchsorted(letters.bounds, at, side="right") - 1
            starts = np.flatnonzero(np.diff(text, prepend=-1))
            total[text[starts]] += np.diff(starts, append=len(text))
            users = self.users(grams)
            for i in range(len(self.languages)):
                bits = (users[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
                hits[text[starts], i] += np.add.reduceat(bits, starts)
        share = hits / np.maximum(total, 1)[:, None]
        return np.clip((share - self.false_share) / (1 - self.false_share), 0, 1), letters.known


def learn_languages(docs: DataFrame) -> LanguageFilter:
    """Build the filter from all ``docs`` (text, lang); rows where either is null teach nothing.

    The driver receives the number of n-grams of each language and the slots
    of the filter, whose number is fixed.
    """
    counts = gram_counts(docs).persist()
    try:
        totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
        languages = sorted(totals, key=lambda lang: (-totals[lang], lang))
        slots = np.zeros((1 << SLOT_BITS, max(1, -(-len(languages) // 64))), dtype=np.uint64)
        if languages:
            numbered = docs.sparkSession.createDataFrame([(lang, i // 64, i % 64, RARE * totals[lang]) for i, lang in enumerate(languages)], "lang string, word int, bit int, least double")
            places = F.array(*[F.expr(f"shiftrightunsigned(gram, {probe * SLOT_BITS}) & {(1 << SLOT_BITS) - 1}") for probe in range(PROBES)])
            used = counts.join(F.broadcast(numbered), "lang").where("n >= least").select("word", F.expr("shiftleft(1L, bit)").alias("users"), F.explode(places).alias("slot"))
            for batch in used.groupBy("slot", "word").agg(F.bit_or("users").alias("users")).toArrow().to_batches():
                slots[batch.column("slot").to_numpy(), batch.column("word").to_numpy()] = batch.column("users").to_numpy().view(np.uint64)
    finally:
        counts.unpersist()
    return LanguageFilter(languages, slots)


def identified(docs: DataFrame, learned: LanguageFilter, held_out: Column) -> DataFrame:
    """The language of every document of ``docs`` (doc_id, text), from its text alone.

    ``score`` is the share of the text's n-grams that the language uses.  Equal
    shares go to the language with more text in training, which also gets texts
    whose n-grams no language uses (score 0).  A text that is null or has no
    letter is ``und`` with score 0, and so is every text if no language was
    learned.  Each row is judged by itself, so repeated rows and null ids stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = [*shared.value.languages, UNKNOWN]
        for batch in slices(batches, "text", 2 << 20):
            best, score = np.full(batch.num_rows, len(languages) - 1), np.zeros(batch.num_rows)
            if len(languages) > 1:
                shares, known = shared.value.shares(pc.fill_null(batch.column("text"), ""))
                best = np.where(known, shares.argmax(axis=1), best)
                score = np.where(known, shares.max(axis=1), 0.0)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "lang_pred": pa.array(languages, pa.string()).take(pa.array(best)), "score": pa.array(score)})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(predict, PREDICTIONS)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by id; those without an id belong to it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def document_languages(docs: DataFrame) -> DataFrame:
    """Learn from four fifths of ``docs`` (doc_id, text, lang) and predict the language of all of them."""
    held = held_out(F.col("doc_id"))
    return identified(docs, learn_languages(docs.where(~held)), held)

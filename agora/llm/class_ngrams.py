"""Perplexity of documents under a class-based bigram model (Brown et al.).

Words belong to classes.  The class of a word is predicted from the class of
the word before it, and the word from its class.  Classes are found by
exchange: each word moves to the class that makes the corpus most likely,
until few words move.

The most frequent words are exchanged first, while all others move together
with those that end alike.  Then every other word of the corpus joins the class
that suits its own neighbours best; these choices are made by tasks, for any
number of words.  Only words that training never saw get their class by their
ending.  All counts come from the whole corpus.  Tasks know the counts and
classes of common words; rare words are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.groups import stored
from agora.llm.text import slices, utf8
from agora.llm.words import hash_words, mixed

N_CLASSES = 64
OWN_UNITS = 4000
ENDINGS = 500
ADDED = 0.1
BACKOFF = 1.0

# Words with at least this share of all tokens are known to every task; there are at most 4 million of them.
COMMON_SHARE = 2.0**-22

# The end of a text counts as a word with this hash.
END = np.uint64(0)


@dataclass
class Tokens:
    """Tokens of texts in a row, an end token after each text."""

    words: np.ndarray
    endings: np.ndarray
    doc: np.ndarray


def tokens_of(texts: list[bytes]) -> Tokens:
    found = hash_words(texts)
    ends = found.starts[1:]
    return Tokens(np.insert(found.hashes, ends, END), np.insert(found.endings, ends, 0), np.insert(found.doc, ends, np.arange(len(texts))))


@dataclass
class Units:
    """What is exchanged between classes: unit 0 is the end of a text, then frequent words, then groups of words that end alike."""

    own: np.ndarray

    def of(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.own, words), len(self.own) - 1)
        group = len(self.own) + (mixed(endings.astype(np.uint64)) % np.uint64(ENDINGS)).astype(np.int64)
        return np.where(self.own[place] == words, place, group)

    def __len__(self) -> int:
        return len(self.own) + ENDINGS


def word_counts(docs: DataFrame) -> DataFrame:
    """Every distinct token of ``docs`` (text): word and n.  Tasks add up their own counts first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            words, n = (np.concatenate(x) for x in zip(*held, strict=True))
            distinct, place = np.unique(words, return_inverse=True)
            return distinct, np.bincount(place, n).astype(np.int64)

        for batch in slices(batches, "text", 2 << 20):
            held.append(np.unique(tokens_of(utf8(batch.column("text"))).words, return_counts=True))
            if sum(len(h[0]) for h in held) > 3_000_000:
                held = [merged()]
            if len(held[0][0]) > 2_000_000:
                yield _count_rows(*held.pop(0))
        if held:
            yield _count_rows(*merged())

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word long, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _count_rows(words: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"word": pa.array(words.view(np.int64)), "n": pa.array(n)})


def unit_pairs(docs: DataFrame, units: Units) -> np.ndarray:
    """How often each unit follows each other one, as a square matrix (before, after)."""
    shared = docs.sparkSession.sparkContext.broadcast(units)
    size = len(units)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, dtype=np.uint32)
        for batch in slices(batches, "text", 2 << 20):
            found = tokens_of(utf8(batch.column("text")))
            unit = shared.value.of(found.words, found.endings)
            pairs, n = np.unique(np.concatenate([[0], unit[:-1]]) * size + unit, return_counts=True)
            total[pairs] += n.astype(np.uint32)
        used = np.flatnonzero(total)
        for start in range(0, len(used), 1 << 20):
            some = used[start : start + (1 << 20)]
            yield pa.record_batch({"pair": pa.array(some), "n": pa.array(total[some].astype(np.int64))})

    rows = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    out = np.zeros(size * size, dtype=np.float32)
    # The table has at most as many rows as the matrix has cells.
    for batch in rows.toArrow().to_batches():
        out[batch.column("pair").to_numpy()] = batch.column("n").to_numpy()
    return out.reshape(size, size)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-12))


def exchange(pairs: np.ndarray, n_classes: int = N_CLASSES, most_moves: float = 0.01) -> np.ndarray:
    """A class for each unit, from the counts of neighbouring units.

    Rounds visit units from the most frequent on, and end when fewer than
    ``most_moves`` of them move.  Each move makes the corpus more likely, so
    rounds do end.
    """
    after, before = pairs.astype(np.float32), np.ascontiguousarray(pairs.T)
    weight = after.sum(axis=1) + before.sum(axis=1)
    order = np.argsort(-weight, kind="stable")
    order = order[weight[order] > 0]
    classes = np.zeros(len(pairs), dtype=np.int64)
    classes[order] = np.arange(len(order)) % n_classes
    by_class = np.zeros((n_classes, len(pairs)))
    np.add.at(by_class, classes, after)
    joint = np.stack([np.bincount(classes, row, n_classes) for row in by_class])
    diagonal = np.arange(n_classes)
    while True:
        moved = 0
        for unit in order:
            old, own = classes[unit], float(after[unit, unit])
            nexts, lasts = np.bincount(classes, after[unit], n_classes), np.bincount(classes, before[unit], n_classes)
            nexts[old] -= own
            lasts[old] -= own
            joint[old] -= nexts
            joint[:, old] -= lasts
            joint[old, old] -= own
            now = _xlogx(joint)
            gain = (_xlogx(joint + nexts) - now).sum(axis=1) + (_xlogx(joint + lasts[:, None]) - now).sum(axis=0)
            cell = joint[diagonal, diagonal]
            gain += _xlogx(cell + nexts + lasts + own) - _xlogx(cell + nexts) - _xlogx(cell + lasts) + now[diagonal, diagonal]
            rows, columns = joint.sum(axis=1), joint.sum(axis=0)
            gain -= _xlogx(rows + nexts.sum() + own) - _xlogx(rows) + _xlogx(columns + lasts.sum() + own) - _xlogx(columns)
            # Entries of the unit's own class pair with both of its sides.
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-3 else old
            joint[new] += nexts
            joint[:, new] += lasts
            joint[new, new] += own
            classes[unit] = new
            moved += new != old
        if moved <= most_moves * len(order):
            return classes


def _steps(joint: np.ndarray) -> np.ndarray:
    """The log10 chance of each class after each class, from how often they follow each other."""
    n_classes = len(joint)
    overall = (joint.sum(axis=0) + 1) / (joint.sum() + n_classes)
    return np.log10((joint + BACKOFF * n_classes * overall) / (joint.sum(axis=1, keepdims=True) + BACKOFF * n_classes))


def chosen_classes(docs: DataFrame, units: Units, classes: np.ndarray, joint: np.ndarray) -> DataFrame:
    """The class that suits each word of ``docs`` (text) best, by the classes of all its neighbours: word, n and class.

    Words that are units of their own are left out.  ``joint`` tells how often
    the classes of units follow each other.
    """
    n_classes, steps = len(joint), _steps(joint)
    shared = docs.sparkSession.sparkContext.broadcast((units, classes))
    # What an occurrence adds to the log chance of the corpus, for each class of the word.
    after, before = steps - np.log10(joint.sum(axis=0) + 1), np.ascontiguousarray(steps.T)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, of_unit = shared.value
        for batch in slices(batches, "text", 2 << 20):
            found = tokens_of(utf8(batch.column("text")))
            unit = known.of(found.words, found.endings)
            which = of_unit[unit]
            at = np.flatnonzero(unit >= len(known.own))
            # An end follows every text, and counts as the word before the first.
            around = np.where(at > 0, which[at - 1], of_unit[0]) * n_classes + which[at + 1]
            words = found.words[at]
            _, first, n = np.unique(mixed(words + mixed(around.astype(np.uint64) + np.uint64(1))), return_index=True, return_counts=True)
            yield pa.record_batch({"word": pa.array(words[first].view(np.int64)), "around": pa.array(around[first].astype(np.int32)), "n": pa.array(n.astype(np.int64))})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n, gains = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, n_classes))
        rows = lambda some: pa.record_batch({"word": pa.array(words[some]), "n": pa.array(n[some]), "class": pa.array(np.round(gains[some], 6).argmax(axis=1).astype(np.int32))})
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last word of a batch may go on in the next.
            every = np.concatenate([words[-1:], batch.column("word").to_numpy()])
            around, times = batch.column("around").to_numpy(), batch.column("n").to_numpy()
            gain = np.concatenate([gains[-1:], times[:, None] * (after[around // n_classes] + before[around % n_classes])])
            starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
            words, n, gains = every[starts], np.add.reduceat(np.concatenate([n[-1:], times]), starts), np.add.reduceat(gain, starts)
            yield rows(slice(None, -1))
        yield rows(slice(-1, None))

    rows = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(neighbours, "word long, around int, n long")
    return rows.repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word long, n long, class int")


@dataclass
class Vocabulary:
    """Words with their counts and classes: all in ``table`` (word, n, class), and the common ones in arrays."""

    table: DataFrame
    units: Units
    classes: np.ndarray
    common: np.ndarray
    common_logs: np.ndarray
    common_classes: np.ndarray
    n_tokens: int
    n_distinct: int


def learn_classes(docs: DataFrame, n_classes: int = N_CLASSES) -> Vocabulary:
    """A class for every word of ``docs`` (text)."""
    counts = stored(word_counts(docs), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    ahead = counts.orderBy((F.col("word") == int(END)).desc(), F.desc("n"), "word").limit(OWN_UNITS + 1).select("word", "n").toArrow()
    words = ahead.column("word").to_numpy().view(np.uint64)
    units = Units(np.unique(np.concatenate([[END], words])))
    classes = exchange(pairs := unit_pairs(docs, units), n_classes)
    by_class = np.zeros((n_classes, len(units)))
    np.add.at(by_class, classes, pairs)
    joint = np.stack([np.bincount(classes, row, n_classes) for row in by_class])
    own = ahead.append_column("class", pa.array(classes[np.searchsorted(units.own, words)].astype(np.int32)))
    table = stored(chosen_classes(docs, units, classes, joint).unionByName(docs.sparkSession.createDataFrame(own)), "word-classes")

    common = table.where(F.col("n") >= COMMON_SHARE * total["n"]).toArrow()
    words = common.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    logs = np.log10(common.column("n").to_numpy() + ADDED)[order]
    return Vocabulary(table, units, classes, words[order], logs, common.column("class").to_numpy().astype(np.uint8)[order], total["n"], total["v"])


def class_sequences(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The classes of all tokens of each row of ``docs`` (doc_id, text), a byte each, with n_tokens, n_known and logs.

    ``logs`` sums up the log10 counts of the tokens.  Rows that repeat an id
    and a text become one, with the number of copies.  Null and empty texts
    hold the end alone.
    """
    v = vocabulary
    shared = docs.sparkSession.sparkContext.broadcast((v.units, v.classes, v.common, v.common_logs, v.common_classes))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, of_unit, known, known_logs, known_classes = shared.value
        for batch in slices(batches, "text", 2 << 20):
            found = tokens_of(utf8(batch.column("text")))
            n_docs = batch.num_rows
            place = np.minimum(np.searchsorted(known, found.words), max(0, len(known) - 1))
            common = known[place] == found.words if len(known) else np.zeros(len(place), dtype=bool)
            which = of_unit[units.of(found.words, found.endings)].astype(np.uint8)
            which[common] = known_classes[place[common]]
            logs = np.bincount(found.doc[common], known_logs[place[common]], n_docs).astype(np.float64)
            sizes = np.bincount(found.doc, minlength=n_docs)
            starts = np.cumsum(sizes) - sizes
            ids = batch.column("doc_id"), batch.column("digest")
            none = pa.nulls(n_docs, pa.int64())
            yield pa.record_batch({"doc_id": ids[0], "digest": ids[1], "word": none, "n": pa.array(sizes), "known": pa.array(np.bincount(found.doc[common], minlength=n_docs)), "logs": pa.array(logs), "data": pa.array([which[a : a + n].tobytes() for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)], pa.binary())})
            rare = np.flatnonzero(~common)
            order = rare[np.lexsort((found.words[rare], found.doc[rare]))]
            words, of = found.words[order], found.doc[order]
            first = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (of[1:] != of[:-1])])) if len(order) else order
            ends = np.append(first, len(order))
            at, none = pa.array(of[first]), pa.nulls(len(first), pa.int64())
            inside = (order - starts[of]).astype(np.int32)
            places = [inside[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            yield pa.record_batch({"doc_id": ids[0].take(at), "digest": ids[1].take(at), "word": pa.array(words[first].view(np.int64)), "n": pa.array(np.diff(ends)), "known": none, "logs": none.cast(pa.float64()), "data": pa.array(places, pa.binary())})

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for data, new, places in zip(*(batch.column(c).to_pylist() for c in ("data", "new", "places")), strict=True):
                which = np.frombuffer(data, dtype=np.uint8)
                if new:
                    which = which.copy()
                    at = np.frombuffer(b"".join(places), dtype=np.int32)
                    which[at] = np.repeat(np.array(new, dtype=np.uint8), [len(p) // 4 for p in places])
                out.append(which.tobytes())
            yield pa.record_batch({**{c: batch.column(c) for c in ("doc_id", "copies", "n_tokens", "n_known", "logs")}, "classes": pa.array(out, pa.binary())})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest"), F.col("text").cast("string").alias("text"))
    found = stored(rows.mapInArrow(look_up, "doc_id long, digest long, word long, n long, known long, logs double, data binary"), "token-classes")
    # Words that training never saw keep the class of their ending.
    rare = found.where("word is not null").select("doc_id", "digest", "word", F.col("n").alias("times"), "data").join(v.table, "word", "left")
    change = F.when(F.col("class").isNotNull(), F.struct("class", "data"))
    rare = rare.groupBy(F.col("doc_id").alias("_doc"), F.col("digest").alias("_digest")).agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("rare_logs"), F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"), F.collect_set(change).alias("changes"))
    whole = found.where("word is null").groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("n", "known", "logs", "data")])
    joined = whole.join(rare, whole["doc_id"].eqNullSafe(rare["_doc"]) & (whole["digest"] == rare["_digest"]), "left")
    logs = F.col("logs") + F.coalesce(F.col("rare_logs") / F.col("copies"), F.lit(0.0))
    known = F.col("known") + F.coalesce((F.col("rare_known") / F.col("copies")).cast("long"), F.lit(0))
    joined = joined.select("doc_id", "copies", F.col("n").alias("n_tokens"), known.alias("n_known"), logs.alias("logs"), "data", F.col("changes.class").alias("new"), F.col("changes.data").alias("places"))
    return joined.mapInArrow(fill, "doc_id long, copies long, n_tokens long, n_known long, logs double, classes binary")


def _followed(batch: pa.RecordBatch, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The class of every token in a batch, and of the token before it."""
    which = np.frombuffer(b"".join(batch.column("classes").to_pylist()), dtype=np.uint8).astype(np.int64)
    return which, np.concatenate([[end], which[:-1]])


def class_pairs(sequences: DataFrame, end: int, n_classes: int = N_CLASSES) -> np.ndarray:
    """How often each class follows each other one in ``sequences``, as a square matrix (before, after)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_classes * n_classes)
        for batch in slices(batches, "classes", 1 << 20):
            which, last = _followed(batch, end)
            times = np.repeat(batch.column("copies").to_numpy(), batch.column("n_tokens").to_numpy())
            total += np.bincount(last * n_classes + which, times, len(total))
        yield pa.record_batch({"pair": pa.array(np.arange(len(total))), "n": pa.array(total)})

    out = np.zeros(n_classes * n_classes)
    found = sequences.select("copies", "n_tokens", "classes").mapInArrow(count, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return out.reshape(n_classes, n_classes)


def perplexities(sequences: DataFrame, vocabulary: Vocabulary, joint: np.ndarray) -> DataFrame:
    """Score every document of ``sequences``: n_tokens, n_known, base_score, score and perplexity.

    ``base_score`` is the log10 probability without classes, from the tokens'
    smoothed counts alone.
    """
    n_classes, end = len(joint), int(vocabulary.classes[0])
    sums = vocabulary.table.groupBy("class").agg((F.sum("n") + ADDED * (F.count(F.lit(1)) + 1)).alias("held")).toArrow()
    held = np.full(n_classes, ADDED)
    held[sums.column("class").to_numpy()] = sums.column("held").to_numpy()
    gains = _steps(joint) - np.log10(held)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "classes", 1 << 20):
            which, last = _followed(batch, end)
            doc = np.repeat(np.arange(batch.num_rows), batch.column("n_tokens").to_numpy())
            yield pa.record_batch({**{c: batch.column(c) for c in ("doc_id", "copies", "n_tokens", "n_known", "logs")}, "gain": pa.array(np.bincount(doc, gains[last, which], batch.num_rows))})

    scored = sequences.mapInArrow(score, "doc_id long, copies long, n_tokens long, n_known long, logs double, gain double")
    base = F.col("logs") - F.col("n_tokens") * float(np.log10(vocabulary.n_tokens + ADDED * (vocabulary.n_distinct + 1)))
    out = scored.select("doc_id", "n_tokens", "n_known", base.alias("base_score"), (F.col("logs") + F.col("gain")).alias("score"), F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("_copy")).drop("_copy")
    return out.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def held_out(doc_id: Column) -> Column:
    """A tenth of all documents, by a checksum of their ids; documents without an id are not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def scored_documents(docs: DataFrame) -> DataFrame:
    """Train on all documents but a held-out tenth, and score all of them."""
    vocabulary = learn_classes(docs.where(~held_out(F.col("doc_id"))).select("text"))
    sequences = stored(class_sequences(docs.select("doc_id", "text"), vocabulary), "class-sequences")
    joint = class_pairs(sequences.where(~held_out(F.col("doc_id"))), int(vocabulary.classes[0]))
    scores = perplexities(sequences, vocabulary, joint)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")

"""Removing strings that repeat anywhere in a corpus, byte by byte.

A suffix array of the whole corpus would show every repeated string, but most
suffixes are unlike all others.  So only some suffixes are sorted, and the
others follow from them:

1.  Strings that start in a row and agree on a place in the text form a run
    (see ``substrings``).  An external sort brings equal runs together.  All
    strings of a run repeat if an earlier run is equal.
2.  Runs that only share the short string at their place are sorted by the
    bytes from there on.  Induction then yields the order and the common
    prefixes of all suffixes before it (see ``suffix_order``).
3.  A place that too many runs share is split by longer strings around it, and
    its parts are sorted in turn, until every part is small or holds equal
    strings only.

Sorts, joins and sums are Spark's, which spill to disk; a task holds a few
thousand runs at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.lineage import cut
from agora.llm.groups import by_key, stored
from agora.llm.substrings import CORE, LENGTH, PLACES, runs_in
from agora.llm.suffix_order import repeated_starts
from agora.llm.text import slices, utf8
from agora.llm.words import mixed

LARGE_GROUP = 100_000
BATCH_RUNS = 20_000

# A null doc_id counts as the smallest.
NO_ID = -(2**63)

KEY = "doc long, digest long"
PLACED = f"{KEY}, start long, n int"


# A run that repeats another one of the same batch is marked in the highest bit beside its start.
KNOWN = 128


def _known_repeats(names: np.ndarray, doc: np.ndarray, digest: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Rows whose name an earlier document or place of the same batch has."""
    order = np.argsort(names, kind="stable")
    same = names[order[1:]] == names[order[:-1]]
    several = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    several = several[np.lexsort((place[several], digest[several], doc[several], names[several]))]
    first = np.flatnonzero(np.concatenate([[True], names[several][1:] != names[several][:-1]])) if len(several) else several
    least = np.repeat(several[first], np.diff(np.append(first, len(several))))
    return several[(doc[several] != doc[least]) | (digest[several] != digest[least]) | (place[several] != place[least])]


def _runs_of(docs: DataFrame) -> DataFrame:
    """The runs of all texts.  Most copies of a frequent run are known from their own batch and spread over all tasks."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for runs in runs_in(utf8(batch.column("text"))):
                if not len(runs.text):
                    continue
                doc, digest = (batch.column(c).to_numpy()[runs.text] for c in ("doc", "digest"))
                place = runs.start << 16 | runs.n << 8 | runs.before
                known = _known_repeats(runs.name, doc, digest, place)
                place[known] |= KNOWN
                runs.core[known] = mixed(runs.core[known] ^ mixed((digest[known] ^ place[known]).view(np.uint64)))
                yield pa.record_batch({"core": pa.array(runs.core.view(np.int64)), "name": pa.array(runs.name.view(np.int64)), "doc": pa.array(doc), "digest": pa.array(digest), "place": pa.array(place)})

    return docs.mapInArrow(extract, f"core long, name long, {KEY}, place long")


def _settled(runs: DataFrame) -> DataFrame:
    """Runs that equal an earlier one, and first runs whose place is shared by an unlike run (``shared``)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("core", "name", "doc", "digest", "place")
        last: np.ndarray | None = None
        # The first run of the latest name is held back until the next name shows whether its core is shared.
        pending: np.ndarray | None = None
        before_pending = False
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in columns])
            if not rows.shape[1]:
                continue
            previous = np.concatenate([rows[:, :1] if last is None else last[:, None], rows[:, :-1]], axis=1)
            fresh = (rows[:2] != previous[:2]).any(axis=0)
            if last is None:
                fresh[0] = True
            repeat = ~fresh & (rows[2:] != previous[2:]).any(axis=0)
            known = rows[4] & KNOWN != 0
            repeat |= known
            firsts = rows[:, fresh & ~known]
            if pending is not None:
                firsts = np.concatenate([pending[:, None], firsts], axis=1)
            if firsts.shape[1]:
                same = firsts[0, 1:] == firsts[0, :-1]
                shared = np.concatenate([[before_pending], same])
                shared[:-1] |= same
                before_pending, pending = bool(shared[-1]), firsts[:, -1]
                chosen = firsts[:, :-1][:, shared[:-1]]
                yield _listed(chosen, True)
            yield _listed(rows[:, repeat], False)
            last = rows[:, -1]
        if pending is not None and before_pending:
            yield _listed(pending[:, None], True)

    ordered = runs.repartition("core").sortWithinPartitions("core", "name", "doc", "digest", "place")
    return ordered.mapInArrow(compare, f"{KEY}, place long, shared boolean")


def _listed(rows: np.ndarray, shared: bool) -> pa.RecordBatch:
    return pa.record_batch({"doc": pa.array(rows[2]), "digest": pa.array(rows[3]), "place": pa.array(rows[4]), "shared": pa.array(np.full(rows.shape[1], shared))})


def _refined(runs: DataFrame, large: DataFrame) -> DataFrame:
    """Split the groups ``large`` (key): by halves of the strings' distances from the place, and by what all strings of a half contain."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                middle = (r["low"] + r["high"]) // 2
                for low, high in ((r["low"], middle), (middle, r["high"])):
                    far, near = min(high - 1, r["before"]), max(low, r["before"] - r["n"] + 1)
                    if far < near:
                        continue
                    at = r["before"] - far
                    common = r["bytes"][r["before"] - low : r["before"] - high + 1 + LENGTH] if r["before"] >= low else b""
                    digest = hashlib.blake2b(common, digest_size=8, person=low.to_bytes(4, "little") + high.to_bytes(4, "little")).digest()
                    out.append(r | {"key": int.from_bytes(digest, "little", signed=True), "low": low, "high": high, "start": r["start"] + at, "n": far - near + 1, "before": far, "bytes": r["bytes"][at : at + far - near + LENGTH]})
            yield pa.RecordBatch.from_pylist(out, schema=batch.schema)

    return runs.join(large, "key").select(*runs.columns).mapInArrow(split, runs.schema)


def _induced(runs: DataFrame) -> DataFrame:
    """Strings of ``runs`` that start earlier in another run of their group."""
    def search(groups: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(groups)
        group = np.repeat(np.arange(len(groups)), [g.num_rows for g in groups])
        doc, digest, start, before = (table.column(c).to_numpy() for c in ("doc", "digest", "start", "before"))
        place = start + before
        order = np.lexsort((place, digest, doc))
        d, g, p = doc[order], digest[order], place[order]
        new = np.concatenate([[False], (d[1:] != d[:-1]) | (g[1:] != g[:-1]) | (p[1:] != p[:-1])])
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.cumsum(new)
        run, at = repeated_starts(group, table.column("bytes").to_pylist(), before.astype(np.int64), rank, LENGTH)
        order = np.lexsort((at, run))
        run, at = run[order], at[order]
        first = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (at[1:] != at[:-1] + 1)])) if len(run) else run
        n = np.diff(np.append(first, len(run)))
        return pa.record_batch({"doc": pa.array(doc[run[first]]), "digest": pa.array(digest[run[first]]), "start": pa.array(start[run[first]] + at[first]), "n": pa.array(n.astype(np.int32))})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in by_key(batches, "key"):
            if group.num_rows < 2:
                continue
            held.append(group)
            size += group.num_rows
            if size >= BATCH_RUNS:
                yield search(held)
                held, size = [], 0
        if held:
            yield search(held)

    suffix = F.expr("substring(bytes, before + 1)")
    return runs.repartition("key").sortWithinPartitions("key", suffix).drop("low", "high").mapInArrow(compare, PLACED)


def _equal_strings(runs: DataFrame) -> DataFrame:
    """The same for groups in which every run is one string, and all are equal."""
    order = F.struct("doc", "digest", "start")
    first = runs.groupBy("key").agg(F.min(order).alias("first"))
    return runs.join(first, "key").where(order > F.col("first")).select("doc", "digest", "start", "n")


def spans(starts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The maximal stretches of bytes (start, end) covered by ``n`` strings from each start on."""
    order = np.argsort(starts, kind="stable")
    low, high = starts[order], np.maximum.accumulate((starts + n + LENGTH - 1)[order]) if len(starts) else starts
    first = np.flatnonzero(np.concatenate([[True], low[1:] > high[:-1]])) if len(low) else np.zeros(0, dtype=np.int64)
    return np.stack([low[first], high[np.append(first[1:], len(low)) - 1]], axis=1) if len(low) else np.zeros((0, 2), dtype=np.int64)


def without(text: bytes, removed: np.ndarray) -> bytes:
    """A text without the given stretches."""
    edges = [0, *removed.ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def repeated_strings(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): its UTF-8 bytes, and where strings of 100 bytes start that also start earlier.

    Earlier means in a document with a smaller doc_id, or further up in the
    same one.  Rows that repeat a doc_id with another text count as documents
    of their own; rows that repeat both are treated alike.  Returns doc_id,
    text (binary) and ``repeats``, an array of numbers that each hold a start
    (above the lowest 16 bits) and how many strings in a row repeat from there
    on (the next 8 bits).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("digest"), text.alias("text"))
    listed = stored(_settled(_runs_of(rows)), "equal-runs")
    listed = listed.groupBy("doc", "digest").agg(F.collect_list(F.when(~F.col("shared"), F.col("place"))).alias("repeats"), F.collect_list(F.when(F.col("shared"), F.col("place"))).alias("open"))
    none = F.array().cast("array<long>")
    parts = stored(rows.join(listed, ["doc", "digest"], "left").select("doc", "digest", F.col("text").cast("binary").alias("text"), F.coalesce("repeats", none).alias("repeats"), F.coalesce("open", none).alias("open")), "open-runs")

    runs = parts.select("doc", "digest", "text", F.explode("open").alias("place"))
    runs = runs.select("doc", "digest", "text", F.shiftright("place", 16).alias("start"), F.expr("cast(shiftright(place, 8) & 255 as int)").alias("n"), F.expr("cast(place & 255 as int)").alias("before"))
    runs = runs.select("doc", "digest", "start", "n", "before", F.expr(f"substring(text, cast(start + 1 as int), n + {LENGTH - 1})").alias("bytes"))
    core = F.xxhash64(F.expr(f"substring(bytes, before + 1, {CORE})"))
    runs = stored(runs.select(core.alias("key"), F.lit(0).alias("low"), F.lit(PLACES).alias("high"), "*"), "shared-runs")
    found = None
    while True:
        large = cut(runs.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.max(F.col("high") - F.col("low")).alias("width")).where(F.col("rows") > LARGE_GROUP))
        more = _induced(runs.join(large, "key", "left_anti")).unionByName(_equal_strings(runs.join(large.where("width = 1"), "key", "left_semi")))
        found = more if found is None else found.unionByName(more)
        if large.where("width > 1").isEmpty():
            break
        runs = stored(_refined(runs, large.where("width > 1").select("key")), "split-runs")
    place = F.shiftleft("start", 16) + F.shiftleft(F.col("n"), 8)
    found = found.groupBy("doc", "digest").agg(F.collect_list(place).alias("more"))
    closed = parts.where(F.size("open") == 0).select("doc", "text", "repeats")
    opened = parts.where(F.size("open") > 0).join(found, ["doc", "digest"], "left").select("doc", "text", F.concat("repeats", F.coalesce("more", none)).alias("repeats"))
    return closed.unionByName(opened).select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "text", "repeats")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that a repeated string covers: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes left."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            repeats = batch.column("repeats")
            places, ends = repeats.flatten().to_numpy(), np.cumsum(repeats.value_lengths().to_numpy())
            rows = []
            for text, some in zip(batch.column("text").to_pylist(), np.split(places, ends[:-1]), strict=True):
                removed = spans(some >> 16, some >> 8 & 255)
                rows.append((len(text), int((removed[:, 1] - removed[:, 0]).sum()), len(removed), without(text, removed)))
            n_bytes, n_removed, n_spans, kept = zip(*rows, strict=True)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": pa.array(n_bytes, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "n_spans": pa.array(n_spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    return repeated_strings(docs).mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_digests(docs: DataFrame) -> DataFrame:
    """What is left of each document without repeated strings, as a SHA-256 digest."""
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Near-copies among documents by a chosen-path similarity join.

Documents are compared as sets of word shingles.  A set's minwise tokens are
its smallest shingles under many hash functions; two sets share as many of
them as they are similar.  Trees of nodes bring similar documents together:
at each node a document follows the few tokens that the node selects, so that
similar documents share a path, and others part.  Nodes branch until they are
small; then all their documents are compared.  Several independent trees
reach the wanted recall.

Tokens only estimate similarity.  They find families of documents that may be
similar; links are then confirmed on the full sets, within each family.  Equal
sets are joined before all this, so copies cost nothing.  No step lists the
pairs of a group: a group is reported as links to its first member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from agora.functions.lineage import cut
from agora.llm.groups import by_key, components, leaders, stored
from agora.llm.text import slices, utf8
from agora.llm.words import hash_words, mixed, runs_of

TOKENS = 64
MISSED = 1e-5
SMALL_NODE = 3000
BLOCK = 600

_SEEDS = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted hashes; a text of fewer words is one shingle."""
    words = hash_words(texts)
    runs = runs_of(words.hashes, size)
    out = []
    for a, b in zip(words.starts[:-1].tolist(), words.starts[1:].tolist(), strict=True):
        out.append(np.unique(runs[a : b - size + 1]) if b - a >= size else runs_of(words.hashes[a:b], b - a)[:1])
    return out


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """The set's smallest shingle under each of 64 hash functions."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[start : start + 4096, None] * _SEEDS).min(axis=0), out=least)
    return mixed(least)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """Number of shingles, a 128-bit key of the set, and its minwise tokens, for every row of doc_id, digest, text."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            sets = shingle_sets(utf8(batch.column("text")), size)
            keys = [np.array([mixed(s).sum(), mixed(s ^ np.uint64(size)).sum()], dtype=np.uint64).tobytes() if len(s) else None for s in sets]
            tokens = [minwise_tokens(s).tobytes() if len(s) else None for s in sets]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "digest": batch.column("digest"), "n_shingles": pa.array(map(len, sets), pa.int64()), "set_key": pa.array(keys, pa.binary()), "tokens": pa.array(tokens, pa.binary())})

    return docs.mapInArrow(sketch, "doc_id long, digest long, n_shingles long, set_key binary, tokens binary")


def _nodes(sets: DataFrame, similarity: float, depth: int, missed: float) -> DataFrame:
    """The nodes that each row of (set_id, tokens) reaches, so many branchings below the roots of independent trees.

    Two sets at the wanted similarity share one of the followed tokens per
    branching on average.  The number of trees makes up for paths that part.
    The rows keep one byte of each token, enough to estimate similarity.
    """
    limit = np.uint64(int(2**64 / (similarity * TOKENS)))
    together = 1.0
    for _ in range(depth):
        together = 1 - math.exp(-together)
    n_trees = math.ceil(math.log(missed) / math.log(1 - together))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.arange(TOKENS, dtype=np.uint64)
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), dtype=np.uint64).reshape(-1, TOKENS)
                brief = pa.array([t.tobytes() for t in tokens.astype(np.uint8)], pa.binary())
                tokens = mixed(tokens + places)
                for tree in range(n_trees):
                    row, node = np.arange(len(tokens)), np.full(len(tokens), depth << 32 | tree, dtype=np.uint64)
                    for _ in range(depth):
                        below = mixed(tokens[row] ^ mixed(node)[:, None])
                        at = np.nonzero(mixed(below + np.uint64(1)) < limit)
                        row, node = row[at[0]], below[at]
                    yield pa.record_batch({"node": pa.array(node.view(np.int64)), "set_id": batch.column("set_id").take(pa.array(row)), "tokens": brief.take(pa.array(row))})

    return sets.mapInArrow(follow, "node long, set_id long, tokens binary")


@F.arrow_udf(IntegerType())
def _n_equal(a: pa.Array, b: pa.Array) -> pa.Array:
    """How many tokens two sets have in common."""
    x, y = (np.frombuffer(b"".join(c.to_pylist()), dtype=np.uint8).reshape(-1, TOKENS) for c in (a, b))
    return pa.array((x == y).sum(axis=1), pa.int32())


def _kin(items: DataFrame, similarity: float, missed: float) -> DataFrame:
    """Links (a, b) that join all sets of ``items`` (set_id, tokens) that may be similar, by their tokens.

    In a node with too many sets to compare them all, each is compared with
    the first.  Nodes that are not of one family even then are split by more
    branchings.
    """
    least = similarity - 4.5 * math.sqrt(similarity * (1 - similarity) / TOKENS)
    sets, links, depth = items.select("set_id", "tokens"), None, 1
    while True:
        nodes = _nodes(sets, similarity, depth, missed)
        large = cut(nodes.groupBy("node").count().where(F.col("count") > SMALL_NODE).select("node"))
        # Few nodes are large; only then do all tasks get their list.
        large = F.broadcast(large) if large.count() <= 100_000 else large
        found = _families(nodes.join(large, "node", "left_anti"), least)
        links = found if links is None else links.unionByName(found)
        if large.isEmpty():
            return links
        crowd = stored(nodes.join(large, "node"), "large-nodes")
        first = crowd.groupBy("node").agg(F.min("set_id").alias("a"), F.min_by("tokens", "set_id").alias("of_first"))
        near = crowd.join(first, "node").where(_n_equal("tokens", "of_first") >= least * TOKENS).select("a", F.col("set_id").alias("b"))
        links = stored(links.unionByName(near), "kin")
        family = components(links).withColumnRenamed("node", "set_id")
        placed = crowd.select("node", "set_id").join(family, "set_id", "left").withColumn("family", F.coalesce("component", "set_id"))
        several = placed.groupBy("node").agg(F.min("family").alias("low"), F.max("family").alias("high")).where("low < high")
        left = cut(crowd.select("node", "set_id").join(several, "node").select("set_id").distinct())
        if left.isEmpty():
            return links
        sets, depth = items.select("set_id", "tokens").join(left, "set_id"), depth + 1


def _families(nodes: DataFrame, least: float) -> DataFrame:
    """Links (a, b) from each set to the first of its kin in a small node: sets joined by estimated similarities of ``least`` or more."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in by_key(batches, "node"):
            ids = node.column("set_id").to_numpy()
            if len(ids) < 2:
                continue
            tokens = np.frombuffer(b"".join(node.column("tokens").to_pylist()), dtype=np.uint8).reshape(-1, TOKENS)
            order = np.argsort(ids, kind="stable")
            ids, tokens = ids[order], tokens[order]
            equal = np.zeros((len(ids), len(ids)), dtype=np.uint8)
            for column in tokens.T:
                equal += column[:, None] == column[None, :]
            first = ids[leaders(equal >= least * TOKENS)]
            linked = first != ids
            yield pa.record_batch({"a": pa.array(first[linked]), "b": pa.array(ids[linked])})

    return nodes.repartition("node").sortWithinPartitions("node").mapInArrow(compare, "a long, b long")


def _confirmed(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the sets of a family that are similar by their full sets.

    A large family is cut into blocks, and every two blocks meet in a task.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_key(batches, "meeting"):
            ids = group.column("set_id").to_numpy()
            if len(ids) < 2:
                continue
            shingles = [np.frombuffer(s, dtype=np.uint64) for s in group.column("shingles").to_pylist()]
            sizes = np.array([len(s) for s in shingles])
            _, place, count = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
            owner = np.repeat(np.arange(len(ids)), sizes)[count[place] > 1]
            column = np.cumsum(count > 1)[place[count[place] > 1]] - 1
            common = np.zeros((len(ids), len(ids)), dtype=np.float32)
            order = np.argsort(column, kind="stable")
            owner, column = owner[order], column[order]
            for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
                low, high = np.searchsorted(column, [start, start + 4096])
                held = np.zeros((len(ids), 4096), dtype=np.float32)
                held[owner[low:high], column[low:high] - start] = 1
                common += held @ held.T
            linked = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - common.astype(np.int64))
            first = ids[leaders(linked)]
            yield pa.record_batch({"a": pa.array(first[first != ids]), "b": pa.array(ids[first != ids])})

    n = F.ceil(F.col("family_size") / BLOCK)
    block = F.pmod(F.xxhash64("set_id"), n)
    other = F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    met = sets.withColumn("block", block).withColumn("other", other)
    meeting = F.xxhash64("family", F.least("block", "other"), F.greatest("block", "other"))
    return met.select(meeting.alias("meeting"), "set_id", "shingles").repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80, missed: float = MISSED) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) into components of similar texts.

    Texts are linked if their shingle sets overlap by ``percent`` of their
    union or more.  Letters A-Z count as lower case.  Two linked texts have a
    chance of at most ``missed`` not to meet in any tree.  Returns for every
    row doc_id, digest (of the text), n_shingles, component (a number that
    only its rows have), component_id (the smallest doc_id that links reach,
    null only if all are null) and kept (whether the row has this doc_id).
    Texts without words are linked with nothing; their component is null.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("digest"), F.col("text").cast("string").alias("text"))
    found = stored(_sketches(rows, shingle_words), "shingle-sketches")
    # Equal sets are one item from here on; it is named by a number made of its key.
    set_id = F.xxhash64("set_key")
    items = found.where("set_key is not null").groupBy(set_id.alias("set_id")).agg(F.min(F.struct("doc_id", "digest")).alias("of"), F.min("doc_id").alias("least"), F.first("tokens").alias("tokens"))
    items = stored(items, "shingle-sets")

    family = components(_kin(items, percent / 100, missed))
    sizes = family.groupBy("component").agg(F.count(F.lit(1)).alias("family_size"))
    members = family.join(sizes, "component").join(items.select(F.col("set_id").alias("node"), "of"), "node")
    members = members.select(F.col("node").alias("set_id"), F.col("component").alias("family"), "family_size", F.col("of.doc_id").alias("_doc"), F.col("of.digest").alias("_digest"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            sets = [s.tobytes() for s in shingle_sets(utf8(batch.column("text")), shingle_words)]
            yield pa.record_batch({"set_id": batch.column("set_id"), "family": batch.column("family"), "family_size": batch.column("family_size"), "shingles": pa.array(sets, pa.binary())})

    texts = rows.join(members, rows["doc_id"].eqNullSafe(members["_doc"]) & (rows["digest"] == members["_digest"]))
    sets = texts.select("set_id", "family", "family_size", "text").mapInArrow(full_sets, "set_id long, family long, family_size long, shingles binary")
    joined = components(_confirmed(sets, percent))

    named = items.select("set_id", "least").join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").select("set_id", "least", F.coalesce("component", "set_id").alias("component"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    of_set = named.join(smallest, "component").select("set_id", "component", "component_id")
    out = found.select("doc_id", "digest", "n_shingles", set_id.alias("set_id"), F.col("set_key").isNull().alias("_none")).join(of_set, "set_id", "left")
    component_id = F.when(F.col("_none"), F.col("doc_id")).otherwise(F.col("component_id"))
    component = F.when(~F.col("_none"), F.col("component"))
    return out.select("doc_id", "digest", "n_shingles", component.alias("component"), component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept"))


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """Components of documents that share 80% of their four-word shingles."""
    return near_copies(docs, shingle_words=4).drop("digest", "component")


def distinct_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each component of near-copies, with the columns of ``docs``: a text of the smallest doc_id.

    Documents without words are all kept.  Ids may repeat or be null.
    """
    rows = near_copies(docs, shingle_words, percent).where("kept").groupBy("component", "doc_id", "digest").agg(F.count(F.lit(1)).alias("n"))
    alone = F.col("component").isNull()
    first = rows.groupBy("component", F.when(alone, F.col("doc_id")).alias("_id"), F.when(alone, F.col("digest")).alias("_text")).agg(F.min(F.struct("digest", "doc_id", "n")).alias("of"))
    first = cut(first.select(F.col("of.doc_id").alias("_doc"), F.col("of.digest").alias("_digest"), (~alone & (F.col("of.n") > 1)).alias("_repeated")))
    keyed = docs.withColumn("_key", F.xxhash64(F.col("text").cast("string")))

    def rows_of(chosen: DataFrame) -> DataFrame:
        return keyed.join(chosen, keyed["doc_id"].cast("long").eqNullSafe(chosen["_doc"]) & (keyed["_key"] == chosen["_digest"]))

    columns = [docs[c] for c in docs.columns]
    repeated = first.where("_repeated")
    if repeated.isEmpty():
        return rows_of(first).select(*columns)
    # Only rows that repeat both id and text are shuffled with their texts.
    one_each = rows_of(repeated).dropDuplicates(["_doc", "_digest"]).select(*columns)
    return rows_of(first.where("not _repeated")).select(*columns).unionByName(one_each)

"""Mixing sources to target weights, in fixed-length blocks of words.

The documents of a source are laid end to end in a pseudorandom order and cut
into blocks.  The mix consists of shards with a fixed number of slots.  How many
slots of a shard each source gets is a multinomial draw, given that all shards
together meet the targets.  A pseudorandom permutation of each source's block
numbers says which block fills a slot; once all are used, it starts over.

Tasks draw the counts of different shards without knowing each other's: the
slots of all shards are halved again and again, with a random draw that depends
only on the half, until one shard is left.

Everything else is a join or a sum over narrow rows.  A source that holds a third
of all rows is laid out in many buckets, and its slots are made in many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.lineage import cut
from agora.llm.text import WORD_PATTERN, n_words

BLOCK_WORDS = 256
SHARD_SLOTS = 4096
MOST_REPEATS = 3

# Documents in a bucket of the layout, on average, and shards that one row makes.
BUCKET_DOCS = 5000
SHARD_RUN = 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Target words per source, for ``sizes`` (source, size).

    Sources take turns at the weights, by code point and null last.  Targets
    share the total of all sizes by weight.  None exceeds ``most_repeats``
    times its source: those sources stop there, and the others share the rest.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(order) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    t = total.select("source", "source_size", "n_docs", turn.alias("source_no"), weight.cast("double").alias("weight"))
    # Sources reach their limit in the order of limit per weight. If all before one have stopped, the level is what the others get per weight.
    t = t.withColumn("limit", most_repeats * F.col("source_size").cast("double")).withColumn("fills_at", F.col("limit") / F.col("weight"))
    by_level = Window.orderBy("fills_at", "source_no")
    rest = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stopped = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    t = t.withColumn("level", (F.sum("source_size").over(everything) - stopped) / F.sum("weight").over(rest))
    level = F.min(F.when(F.col("fills_at") >= F.col("level"), F.struct("fills_at", "source_no", "level"))).over(everything)["level"]
    return t.withColumn("target", F.least("limit", F.coalesce(level, F.lit(0.0)) * F.col("weight"))).drop("limit", "fills_at", "level", "weight")


def lay_out(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Number the rows of ``sizes`` and add ``start``, the words that lie before each in its source."""
    buckets = F.ceil(F.col("n_docs") / BUCKET_DOCS)
    order = F.xxhash64("doc_id")
    placed = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    placed = placed.withColumn("bucket", F.pmod(order, buckets))
    inside = Window.partitionBy("source_no", "bucket").orderBy(order, "doc_id", "size", "digest")
    before = F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = placed.withColumn("inside", before).withColumn("row", F.row_number().over(inside))
    held = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).groupBy("source_no", F.pmod(order, buckets).alias("bucket")).agg(F.sum("size").alias("held"))
    ahead = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.select("source_no", "bucket", F.coalesce(F.sum("held").over(ahead), F.lit(0)).alias("ahead"))
    return placed.join(offsets, ["source_no", "bucket"]).withColumn("start", F.col("ahead") + F.col("inside")).drop("ahead", "inside")


def permuted(index: np.ndarray, length: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..length-1 for each seed, at the given indexes.

    Four Feistel rounds permute the next power of four; results beyond the
    length go round again until they fall inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(length, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.ones(len(index), dtype=bool)
    while todo.any():
        left, right, m = out[todo] >> half[todo], out[todo] & mask[todo], mask[todo]
        for turn in range(4):
            mixed = (right + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15) + seed[todo].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & m)
        out[todo] = (left << half[todo]) | right
        todo &= out >= length.astype(np.uint64)
    return out.astype(np.int64)


def drawn(counts: np.ndarray, n: int, draw: np.random.Generator) -> np.ndarray:
    """How many of ``n`` slots taken at random are of each source, where ``counts`` slots are."""
    out, rest = np.zeros_like(counts), int(counts.sum())
    for i, held in enumerate(counts.tolist()):
        rest -= held
        if held + rest < 1_000_000_000:
            out[i] = draw.hypergeometric(held, rest, n)
        else:
            # Beyond numpy's range, a normal draw of the same mean and spread.
            share, left = held / (held + rest), (held + rest - n) / (held + rest - 1)
            near = round(draw.normal(n * share, (n * share * (1 - share) * left) ** 0.5))
            out[i] = min(max(near, n - rest, 0), held, n)
        n -= int(out[i])
    return out


def shard_counts(counts: np.ndarray, n_shards: int, first: int, last: int, shard_slots: int = SHARD_SLOTS, seed: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For the shards from ``first`` to ``last``: the shard, the slots that each source has in earlier shards, and those in this one.

    ``counts`` are the slots of the sources in all ``n_shards`` shards.  All
    shards but the last are full.
    """

    def halves(low: int, high: int, before: np.ndarray, held: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        if low > last or high < first:
            return
        if low == high:
            yield low, before, held
            return
        middle = (low + high) // 2
        lower = drawn(held, (middle - low + 1) * shard_slots, np.random.default_rng([seed, low, high]))
        yield from halves(low, middle, before, lower)
        yield from halves(middle + 1, high, before + lower, held - lower)

    yield from halves(0, n_shards - 1, np.zeros_like(counts), counts)


def draw_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 0) -> DataFrame:
    """The slots of the mix: shard, place in the shard's order, source_no and block.

    The list of sources goes to every task that makes shards.
    """
    t = targets.where("source_size > 0").withColumn("n_blocks", F.ceil(F.col("source_size") / block_words))
    t = t.withColumn("n_slots", F.round(F.col("target") * F.col("n_blocks") / F.col("source_size")).cast("long")).where("n_slots > 0")
    sources = t.agg(F.array_sort(F.collect_list(F.struct("source_no", "n_slots", "n_blocks"))).alias("sources"), F.ceil(F.sum("n_slots") / shard_slots).alias("n_shards"))
    runs = sources.where("n_shards > 0").withColumn("run", F.explode(F.expr(f"sequence(0, (n_shards - 1) div {SHARD_RUN})")))
    # The rows are few and small, but stand for many slots: with a number given, Spark does not merge them into one task.
    runs = runs.repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "run")

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                source_no, n_slots, n_blocks = (np.array([s[c] for s in row.sources], dtype=np.int64) for c in ("source_no", "n_slots", "n_blocks"))
                for shard, before, held in shard_counts(n_slots, row.n_shards, row.run * SHARD_RUN, (row.run + 1) * SHARD_RUN - 1, shard_slots, seed):
                    of = np.repeat(np.arange(len(held)), held)
                    slot = np.arange(len(of)) - np.repeat(np.cumsum(held) - held, held) + before[of]
                    block = permuted(slot % n_blocks[of], n_blocks[of], source_no[of] + 1000 * seed)
                    place = np.random.default_rng([seed, shard]).permutation(len(of))
                    yield pd.DataFrame({"shard": shard, "place": place, "source_no": source_no[of], "block": block})

    return runs.mapInPandas(shards, "shard long, place long, source_no long, block long")


def _blocks_and_slots(docs: DataFrame, weights: tuple[int, ...], most_repeats: int, block_words: int, shard_slots: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """The runs of each document's words by the block they lie in, and the slots of the mix."""
    sizes = cut(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), n_words(F.col("text")).alias("size"), F.xxhash64("text").alias("digest")))
    targets = cut(source_targets(sizes, weights, most_repeats))
    b = block_words
    runs = lay_out(sizes, targets).withColumn("block", F.explode_outer(F.expr(f"case when size > 0 then sequence(start div {b}, (start + size - 1) div {b}) end")))
    first = F.greatest(F.col("block") * b - F.col("start"), F.lit(0))
    words = F.least((F.col("block") + 1) * b - F.col("start"), F.col("size")) - first
    return runs.withColumns({"first": first, "words": words}), draw_slots(targets, b, shard_slots, seed)


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = MOST_REPEATS, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 0) -> DataFrame:
    """What the shards of a mix take of each document of ``docs`` (doc_id, text, source).

    Returns doc_id, digest (of the text), size, source_size, target, taken and
    ``parts``: the runs of the document's words that lie in one block each,
    with the first word, the number of words, and how often they are taken.
    Documents without words have size 0 and no parts.  Reruns agree.
    """
    runs, slots = _blocks_and_slots(docs, weights, most_repeats, block_words, shard_slots, seed)
    document = ["source_no", "bucket", "row", "doc_id", "digest", "size", "source_size", "target"]
    filled = runs.join(slots, ["source_no", "block"], "left").groupBy(*document, "block", "first", "words").agg(F.count("shard").alias("times"))
    return (
        filled.groupBy(*document)
        .agg(F.coalesce(F.sum(F.col("words") * F.col("times")), F.lit(0)).alias("taken"), F.array_sort(F.collect_list(F.when(F.col("size") > 0, F.struct("first", "words", "times")))).alias("parts"))
        .select("doc_id", "digest", "size", "source_size", "target", "taken", "parts")
    )


def mixed_shards(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = MOST_REPEATS, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 0) -> DataFrame:
    """The shards of the mix, ready to train on: shard, place, source and text of every block.

    A block's documents follow each other, divided by line ends.  Only a
    source's last block has fewer than ``block_words`` words.
    """
    runs, slots = _blocks_and_slots(docs, weights, most_repeats, block_words, shard_slots, seed)
    run = F.struct("source_no", "source", "block", (F.col("start") + F.col("first")).alias("at"), "first", "words")
    # Rows that repeat doc_id and text lie in different blocks; one copy of the text serves them all.
    wanted = runs.where("size > 0").groupBy("doc_id", "digest").agg(F.collect_list(run).alias("runs"))
    texts = docs.select(F.col("doc_id").cast("long").alias("_doc"), F.xxhash64("text").alias("_of"), "text").groupBy("_doc", "_of").agg(F.first("text").alias("text"))

    @F.pandas_udf("array<string>")
    def cut_out(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([runs_in(t, [(r["first"], r["words"]) for r in rs]) for t, rs in zip(texts, runs, strict=True)], dtype=object)

    pieces = texts.join(wanted, F.col("_doc").eqNullSafe(F.col("doc_id")) & (F.col("_of") == F.col("digest")))
    pieces = pieces.select(F.explode(F.arrays_zip("runs", cut_out("text", "runs").alias("texts"))).alias("p")).select("p.runs.*", F.col("p.texts").alias("text"))
    inside = F.array_sort(F.collect_list(F.struct("at", "text")))
    blocks = pieces.groupBy("source_no", "block").agg(F.first("source").alias("source"), F.array_join(inside["text"], "\n").alias("text"))
    return slots.join(blocks, ["source_no", "block"]).select("shard", "place", "source", "text")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    Each pass over a document gives a row with the words taken in that pass:
    its whole text unless a block at its edge was left out.  Rows that repeat
    doc_id and text are taken alike.  ``n_chars`` follows the new text.
    """
    parts = mix(docs, **settings).where("taken > 0").groupBy(F.col("doc_id").alias("_doc"), F.col("digest").alias("_of")).agg(F.first("parts").alias("_parts"))
    keyed = docs.withColumn("_digest", F.xxhash64("text"))
    joined = keyed.join(parts, keyed["doc_id"].cast("long").eqNullSafe(F.col("_doc")) & (F.col("_digest") == F.col("_of"))).drop("_doc", "_of", "_digest")
    most = F.array_max(F.transform("_parts", lambda p: p["times"]))
    passes = joined.withColumn("_pass", F.explode(F.sequence(F.lit(1).cast("long"), most)))
    inside = F.filter("_parts", lambda p: p["times"] >= F.col("_pass"))
    runs = passes.withColumn("_whole", F.size(inside) == F.size("_parts")).withColumn("_runs", inside)

    @F.pandas_udf("string")
    def taken(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([words_of(t, [(r["first"], r["words"]) for r in rs]) for t, rs in zip(texts, runs, strict=True)], dtype=object)

    partial = runs.where(~F.col("_whole")).withColumn("text", taken("text", "_runs"))
    out = runs.where("_whole").unionByName(partial).drop("_parts", "_pass", "_whole", "_runs")
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def runs_in(text: str, runs: list[tuple[int, int]]) -> list[str]:
    """The text of each run of words (first, number), with the white space between its words."""
    spans = [m.span() for m in re.finditer(WORD_PATTERN, text)]
    return [text[spans[first][0] : spans[first + n - 1][1]] for first, n in runs]


def words_of(text: str, runs: list[tuple[int, int]]) -> str:
    """The given runs of words of a text as one text; runs that follow each other keep the white space between them."""
    joined: list[tuple[int, int]] = []
    for first, n in runs:
        if joined and sum(joined[-1]) == first:
            first, n = joined[-1][0], joined.pop()[1] + n
        joined.append((first, n))
    return "\n".join(runs_in(text, joined))


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes."""
    return mix(docs).drop("digest", "parts")

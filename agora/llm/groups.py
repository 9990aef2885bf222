"""Groups of rows: streaming them through Arrow tasks, and joining linked items into components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.lineage import cut, work_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a compressed table in the shared work folder and read it from there.

    Shuffle files of this write are freed at once: nothing reads them again.
    """
    spark, path = df.sparkSession, work_folder(df.sparkSession, name)
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.parquet(path)


def by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows with the same ``key``, from batches in which they follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            held.append(batch.slice(start, end - start))
            if end < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def leaders(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first member of each item's component."""
    out = np.full(len(linked), -1)
    for i in range(len(linked)):
        if out[i] < 0:
            out[i], front = i, np.array([i])
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (out < 0))
                out[front] = i
    return out


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): every node with the smallest node that it reaches.

    Each round takes the smallest label among neighbours and then follows that
    label's own label, so long chains halve.  Sums and joins alone are used: a
    node with many neighbours is spread over tasks.
    """
    ways = F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in ("ab", "ba", "aa", "bb")])
    both = cut(edges.select(F.explode(ways).alias("way")).select("way.*").distinct())
    labels = cut(both.groupBy("a").agg(F.min("b").alias("label")))
    while True:
        seen = both.join(labels.select(F.col("a").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        jump = labels.select(F.col("a").alias("near"), F.col("label").alias("next"))
        found = cut(seen.join(jump, "near").join(labels, "a").select("a", F.least("near", "next").alias("new"), "label"))
        done = found.where("new != label").isEmpty()
        labels = found.select("a", F.col("new").alias("label"))
        if done:
            return labels.select(F.col("a").alias("node"), F.col("label").alias("component"))

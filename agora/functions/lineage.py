"""Lineage cuts and shared work folders for iterative and multi-step jobs.

Iterative jobs (pointer jumping, rank iteration) and write jobs materialise
intermediate states with reliable checkpoints in the folder named by
``spark.checkpoint.dir``, a folder that every executor can reach, so a lost
executor costs a recomputation from the last cut, not from the start.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows of a shuffle that a task gets at most, give or take chance, and those that are worth a task of their own.
ROWS_PER_TASK = 500_000
LEAST_ROWS = 20_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; an error if none is set."""
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        # A folder set with SparkContext.setCheckpointDir after start-up.
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        found = opt.get() if opt.isDefined() else None
    if not found and spark.sparkContext.master.startswith("local"):
        # One machine runs every task in local mode, so a local folder is shared.
        found = tempfile.mkdtemp(prefix="agora-checkpoints-")
        spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return found.rstrip("/")


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint and return it with a short lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def tasks_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Deal all shuffles that run inside by the number of rows, not by their bytes.

    Rows of a few numbers take little room while they are moved, but many times
    that once they are sorted.  Tasks filled up by bytes then need more memory
    the larger a table is.
    """
    number = max(-(-rows // ROWS_PER_TASK), min(spark.sparkContext.defaultParallelism, -(-rows // LEAST_ROWS)), 1)
    wanted = {"spark.sql.shuffle.partitions": str(number), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def cut_by(df: DataFrame, *columns: str) -> DataFrame:
    """Materialise ``df`` dealt by ``columns``, so that later joins and groups on them need not move these rows.

    Spark only remembers how a checkpoint is dealt if it was planned without
    adaptive execution.
    """
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return cut(df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *columns).sortWithinPartitions(*columns))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)

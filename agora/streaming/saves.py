"""Applying a save feed that arrives as a stream.

Rows arrive in any order of saved_at, and a row may arrive twice.  Each
micro-batch is staged once per seq (already staged seqs are dropped), then
every batch that is complete and follows the last applied batch is applied
with the same set-based rules as the batch job, and committed atomically
with the number of the last applied batch.

A batch is complete when as many distinct seqs have arrived as its row in the
feed's table of batches says.  A batch that is incomplete or not listed holds
back itself and all later ones; its rows stay staged, also between runs.
saved_at never decides anything: client clocks do not follow arrival.

After each apply, staging is compacted to rows of unapplied batches, so an
epoch reads only what is still pending.

Restarts: the stream checkpoint records which input files were consumed,
and each staging commit records its epoch, so a replayed epoch stages
nothing twice; applied batches are recorded in the table's commit.
"""

from __future__ import annotations

import uuid
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from agora import schema as S
from agora.plans.layout import StoredTable
from agora.plans.store import SnapshotStore
from agora.sources import read_table
from agora.streaming.sources import read_stream

class SaveStreamApplier:
    """foreachBatch handler that stages feed rows and applies complete batches."""

    def __init__(self, spark: SparkSession, source_root: str, store_root: str, feed: str):
        self.spark = spark
        self.source_root = source_root
        self.store = SnapshotStore(spark, store_root)
        self.feed = feed
        self.table = S.SAVE_FEEDS[feed]
        self.staged = f"staged_{feed}"

    def _staged_rows(self) -> DataFrame | None:
        return self.store.read(self.staged, S.SCHEMAS[self.feed]) if self.store.current(self.staged) else None

    def stage(self, batch: DataFrame, epoch: int) -> None:
        version = self.store.current(self.staged)
        if version is not None and version.meta.get("epoch", -1) >= epoch:
            return
        fresh = batch.dropDuplicates(["seq"])
        staged = self._staged_rows()
        if staged is not None:
            fresh = fresh.join(staged.select("seq"), "seq", "left_anti")
        self.store.commit(self.staged, fresh, append=version is not None, meta={"epoch": epoch})

    def apply_complete(self) -> None:
        staged = self._staged_rows()
        if staged is None:
            return
        version = self.store.current(self.table)
        applied = version.meta.get("through_batch") if version else None
        pending = staged if applied is None else staged.where(F.col("batch_id") > F.lit(int(applied)))
        through = self._complete_through(pending, applied)
        if through is None:
            return
        rows = pending.where(F.col("batch_id") <= F.lit(int(through)))
        current = StoredTable.current(self.store, self.table, self.source_root)
        out = current.apply(rows)
        tag = f"through-{through}-{uuid.uuid4().hex[:8]}"
        self.store.write_side("quarantine", self.feed, out.quarantined, tag)
        self.store.write_side("inserted_ids", self.feed, out.inserted, tag)
        current.after(out).commit({"through_batch": int(through), "run_tag": tag})
        # Keep only rows of unapplied batches staged, so later epochs read what is still pending.
        epoch = self.store.current(self.staged).meta.get("epoch", -1)
        left = staged.where(F.col("batch_id") > F.lit(int(through)))
        self.store.commit(self.staged, left, meta={"epoch": epoch})

    def _complete_through(self, pending: DataFrame, applied: int | None) -> int | None:
        """The last batch before the first one that is incomplete or not listed."""
        listed = read_table(self.spark, self.source_root, self.feed.removesuffix("s") + "_batches")
        if applied is not None:
            listed = listed.where(F.col("batch_id") > F.lit(int(applied)))
        arrived = pending.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
        batches = listed.join(arrived, "batch_id", "full").select(
            "batch_id", (F.coalesce("n", F.lit(0)) >= F.col("num_saves")).alias("complete")
        )
        held = batches.where(~F.coalesce("complete", F.lit(False))).agg(F.min("batch_id")).first()[0]
        ready = batches if held is None else batches.where(F.col("batch_id") < F.lit(int(held)))
        return ready.join(arrived, "batch_id", "left_semi").agg(F.max("batch_id")).first()[0]

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        self.stage(batch, epoch)
        self.apply_complete()


def start_save_stream(
    spark: SparkSession, source_root: str, store_root: str, feed: str,
    max_files_per_trigger: int | None = None, processing_time: str | None = "1 minute",
) -> tuple[StreamingQuery, SaveStreamApplier]:
    """Start applying a save feed continuously; ``processing_time=None`` drains what is available and stops."""
    applier = SaveStreamApplier(spark, source_root, store_root, feed)
    writer = (
        read_stream(spark, source_root, feed, max_files_per_trigger)
        .writeStream.foreachBatch(applier)
        .option("checkpointLocation", f"{store_root}/_streams/{feed}")
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start(), applier


def stream_apply_saves(
    spark: SparkSession, source_root: str, store_root: str, feed: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the save stream over all available input, then return the committed table."""
    query, applier = start_save_stream(
        spark, source_root, store_root, feed, max_files_per_trigger, processing_time=None
    )
    query.awaitTermination()
    applier.apply_complete()
    if applier.store.current(applier.table) is None:
        return read_table(spark, source_root, applier.table)
    return applier.store.read(applier.table)

"""The batch ledger: which feed batches are accepted and where their new ids start.

A feed is applied in ascending batch_id.  Each batch is summarised by one
ledger row, computed in parallel from the feed:

* ``n_insert``: rows that insert when the batch is accepted;
* ``hard_bad``: rows that reject the batch whatever came before;
* ``soft_bad_min``: the smallest id above the table's starting maximum named
  by a row that rejects the batch only if that id already exists, i.e. if
  earlier accepted batches inserted it (NULL when there is none).

The largest id before a batch (its ``base``) is the starting maximum plus
the inserts of earlier accepted batches, a running sum over the ledger.
Only batches with a ``soft_bad_min`` depend on earlier decisions.  The
ledger is solved by iteration: assume those batches accepted, compute every
base with a distributed running sum, re-decide them against their bases, and
repeat until the set of rejected batches stops changing.  A set that
reproduces itself is the in-order answer (by induction over batch order),
and each pass fixes at least the first batch it got wrong, so the loop ends;
with no such batches it ends after one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions import ranking
from agora.functions.lineage import cut


def exclusive_running_sum(df: DataFrame, order_col: str, value_col: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value_col`` over rows with a smaller ``order_col`` (unique).

    Sums inside fixed-width buckets of ``order_col`` run in parallel; only
    the table of bucket totals is ordered in one place.
    """
    width = ranking.BUCKET_WIDTH
    tagged = df.withColumn("_bucket", F.expr(f"`{order_col}` div {int(width)}"))
    totals = tagged.groupBy("_bucket").agg(F.sum(value_col).alias("_total"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.withColumn("_inside", F.coalesce(F.sum(value_col).over(inside), F.lit(0)))
        .join(offsets, "_bucket", "inner")
        .withColumn(out, (F.col("_offset") + F.col("_inside")).cast("bigint"))
        .drop("_bucket", "_offset", "_inside")
    )


def decide(summary: DataFrame, start_max: int) -> DataFrame:
    """Solve the ledger: (batch_id, accepted, base) for every batch of ``summary``."""
    state = cut(
        summary.select("batch_id", "n_insert", "hard_bad", "soft_bad_min").withColumn("_soft_reject", F.lit(False))
    )
    while True:
        accepted = (F.col("hard_bad") == 0) & ~F.col("_soft_reject")
        weighted = state.withColumn("_w", F.when(accepted, F.col("n_insert")).otherwise(F.lit(0)))
        based = exclusive_running_sum(weighted, "batch_id", "_w", "_before").withColumn(
            "base", F.lit(int(start_max)) + F.col("_before")
        )
        redecided = based.withColumn(
            "_next", F.coalesce(F.col("soft_bad_min") <= F.col("base"), F.lit(False))
        )
        nxt = cut(redecided.select("batch_id", "n_insert", "hard_bad", "soft_bad_min", "base",
                                   F.col("_soft_reject").alias("_was"), F.col("_next").alias("_soft_reject")))
        changed = nxt.where(F.col("_was") != F.col("_soft_reject")).limit(1).count()
        state = nxt.drop("_was")
        if changed == 0:
            break
    return state.select(
        "batch_id", ((F.col("hard_bad") == 0) & ~F.col("_soft_reject")).alias("accepted"), "base"
    )

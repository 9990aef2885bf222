"""Applying save feeds to users, questions and replies.

A save row with a NULL id inserts; a row with an id overwrites every data
column of that id (NULLs included, never merged with old values).  Batches
apply in ascending batch_id, rows in seq order:

* inserts of an accepted batch get ids M+1, M+2, ... in seq order, M being the
  largest id before the batch;
* a row whose id does not exist when its batch starts is a no-op;
* a batch is rejected whole, using no ids, when a row that is not a no-op
  leaves a required column NULL.

Everything except the ledger fold runs as set operations over the whole feed:
one summary aggregate per batch, one join to place new ids, one aggregate to
keep the latest write per id, and one join to merge it into the state.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions.feeds import distinct_seq
from agora.functions.joins import left_join_sparse
from agora.functions.lineage import cut
from agora.functions.ranking import positions_within
from agora.plans.ledger import decide


@dataclass(frozen=True)
class SaveOutcome:
    """Result of applying a feed: next state, new ids, rejected batches and their rows."""

    state: DataFrame
    inserted: DataFrame  # (seq, id) of every inserted row
    rejected: DataFrame  # (batch_id, bad_rows) of every rejected batch
    quarantined: DataFrame  # feed rows of rejected batches
    ledger: DataFrame  # (batch_id, accepted, base)
    added: DataFrame  # inserted rows with all table columns
    audit: DataFrame  # per batch: accepted, rows, inserted, updated, no_ops, bad_rows
    updated: DataFrame  # (id) of every existing row that an accepted write overwrites
    writes: DataFrame  # (batch_id, seq, id, data columns) of every row that took effect


def _any_null(columns: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def largest_id(state: DataFrame) -> int:
    """Largest id of a table, 0 when empty (one scalar to the driver)."""
    found = state.agg(F.max("id")).first()[0]
    return int(found) if found is not None else 0


def apply_saves(
    state: DataFrame, feed: DataFrame, table: str, inserts: bool = True, updates: bool = True, start_max: int | None = None
) -> SaveOutcome:
    """Apply a save feed (already read) to ``state``, the table ``table`` as it stands.

    ``inserts`` / ``updates`` restrict the feed to rows with NULL / non-NULL id.
    ``state`` may leave out rows whose ids the feed does not name; then
    ``start_max`` is the largest id of the whole table.
    """
    required = S.REQUIRED[table]
    data_cols = S.data_columns(table)
    rows = distinct_seq(feed).select("seq", "batch_id", "id", *data_cols)
    if not inserts:
        rows = rows.where(F.col("id").isNotNull())
    if not updates:
        rows = rows.where(F.col("id").isNull())
    start_max = largest_id(state) if start_max is None else start_max

    known = state.select("id", F.lit(True).alias("_known"))
    # All outcomes below start from these rows, so the table is read for them once.
    rows = cut(left_join_sparse(rows, known, "id", "seq").select(
        "seq", "batch_id", "id", *data_cols,
        F.col("id").isNull().alias("_insert"),
        F.col("_known").isNotNull().alias("_known"),
        _any_null(required).alias("_bad"),
    ))
    # An id above the starting maximum exists only once an earlier accepted batch inserted it.
    pending_id = (~F.col("_insert")) & (~F.col("_known")) & (F.col("id") > F.lit(start_max))
    hard = F.col("_bad") & (F.col("_insert") | F.col("_known"))
    summary = rows.groupBy("batch_id").agg(
        F.count(F.when(F.col("_insert"), F.lit(1))).alias("n_insert"),
        F.count(F.when(hard, F.lit(1))).alias("hard_bad"),
        F.min(F.when(F.col("_bad") & pending_id, F.col("id"))).alias("soft_bad_min"),
    )
    ledger = decide(summary, start_max)

    placed = rows.join(ledger, "batch_id", "inner")
    exists_at_start = F.col("_known") | (pending_id & (F.col("id") <= F.col("base")))
    rejects = placed.where(~F.col("accepted"))
    rejected = (
        rejects.where(F.col("_bad") & (F.col("_insert") | exists_at_start))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("bad_rows"))
    )
    quarantined = rejects.select("seq", "batch_id", "id", *data_cols)

    accepted = placed.where(F.col("accepted"))
    new_rows = positions_within(accepted.where(F.col("_insert")), ["batch_id"], "seq", out="_pos").select(
        "batch_id", "seq", (F.col("base") + F.col("_pos")).alias("id"), *data_cols
    )
    inserted = new_rows.select("seq", "id")

    writes = accepted.where(~F.col("_insert") & exists_at_start)
    latest = writes.groupBy("id").agg(
        F.max_by(F.struct(*data_cols), F.struct("batch_id", "seq")).alias("_new")
    )
    grown = state.select("id", *data_cols).unionByName(new_rows.select("id", *data_cols))
    merged = grown.join(latest, "id", "left")
    hit = F.col("_new").isNotNull()
    next_state = merged.select(
        "id", *[F.when(hit, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in data_cols]
    )
    audit = placed.groupBy("batch_id", "accepted").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("accepted") & F.col("_insert"), F.lit(1))).alias("inserted"),
        F.count(F.when(F.col("accepted") & ~F.col("_insert") & exists_at_start, F.lit(1))).alias("updated"),
        F.count(F.when(~F.col("_insert") & ~exists_at_start, F.lit(1))).alias("no_ops"),
        F.count(F.when(F.col("_bad") & (F.col("_insert") | exists_at_start), F.lit(1))).alias("bad_rows"),
    )
    return SaveOutcome(
        next_state, inserted, rejected, quarantined, ledger, new_rows.select("id", *data_cols), audit,
        latest.select("id"), new_rows.unionByName(writes.select(*new_rows.columns)),
    )

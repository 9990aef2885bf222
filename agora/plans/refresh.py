"""Bringing the whole forum up to date: six feeds, five tables, one commit.

Each feed is applied to the tables as the feeds before it left them.  All new
data goes to folders that no reader knows yet.  One commit file then names the
folders of all five tables together with the last batch applied of each feed.
A run that stops before that leaves the previous snapshot as it was, and the
next run applies the same batches again; a run without new batches commits
nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions.joins import left_join_sparse
from agora.functions.lineage import cut
from agora.operators.metrics import question_summary
from agora.plans.jobs import IMPORTS, applied_marks, imported, linked, saved
from agora.plans.layout import StoredTable
from agora.plans.store import SnapshotStore
from agora.sources import read_table

Tables = dict[str, StoredTable]


def refresh(spark: SparkSession, source_root: str, store_root: str) -> tuple[Tables, Tables]:
    """Apply all pending rows of the six feeds and publish the result; returns the tables before and after.

    Imports come before saves, so saves can overwrite imported rows, and
    imported replies can name imported questions.
    """
    before, _, published = _refreshed(spark, source_root, store_root)
    return before, published


def _refreshed(spark: SparkSession, source_root: str, store_root: str) -> tuple[Tables, Tables, Tables]:
    """The tables before, after all feeds, and as published.

    The last two hold the same rows.  Published tables have copies of the
    folders outside the store, which the other two still share.
    """
    store = SnapshotStore(spark, store_root)
    before = {t: StoredTable.current(store, t, source_root) for t in S.STATE_TABLES}
    tables, marks = dict(before), {t: applied_marks(store, t) for t in S.STATE_TABLES}
    pending = False

    for feed, table in IMPORTS.items():
        found = imported(tables[table], marks[table], source_root, feed, tables["users"].read(), tables["questions"].read())
        if found is not None:
            (tables[table], marks[table]), pending = found, True
    for feed, table in S.SAVE_FEEDS.items():
        found = saved(tables[table], marks[table], source_root, feed)
        if found is not None:
            (tables[table], marks[table]), pending = found, True

    feed, tag = read_table(spark, source_root, "link_appends"), uuid.uuid4().hex[:12]
    unseen = {table: linked(tables[table], marks[table], feed, kind) for table, kind in S.LINK_KINDS.items()}
    if any(not rows.isEmpty() for rows in unseen.values()):
        store.write_side("appended_seqs", tag, feed.select("seq").distinct(), "seqs")
        for table, rows in unseen.items():
            tables[table] = tables[table].appended(rows)
            marks[table] = {**marks[table], "runs": [*marks[table].get("runs", []), tag]}
        pending = True

    if not pending and all(t.is_owned for t in before.values()):
        return before, before, before
    published = {name: table.owned() for name, table in tables.items()}
    store.publish_folders({name: table.folders for name, table in published.items()}, marks)
    return before, tables, published


def refresh_forum(spark: SparkSession, source_root: str, store_root: str) -> DataFrame:
    """Refresh the forum and list its questions with their authors and current counts."""
    _, after = refresh(spark, source_root, store_root)
    users, questions, replies, follows, likes = (after[t].read() for t in S.STATE_TABLES)
    counts = question_summary(questions, users, likes, follows, replies)
    return questions.select("id", "title").join(counts, "id").select(
        "id", "title", "author_id", "author_fname", "author_lname", "num_replies", "num_follows", "num_likes"
    )


def changed_rows(before: StoredTable, after: StoredTable) -> DataFrame:
    """Rows of ``after`` that are new or differ: the table's columns, change and changed_columns.

    Only folders that one of the two states does not share are read.
    """
    old = before.store.read_folders(before.table, [f for f in before.folders if f not in after.folders])
    new = after.store.read_folders(after.table, [f for f in after.folders if f not in before.folders])
    if "id" not in new.columns:
        # Links have no key, so their numbers are compared: each action more than before is a new row.
        signed = new.withColumn("n", F.lit(1)).unionByName(old.withColumn("n", F.lit(-1)))
        more = signed.groupBy(*new.columns).agg(F.sum("n").alias("n")).where("n > 0")
        rows = more.select(*new.columns, F.explode(F.sequence(F.lit(1).cast("long"), "n"))).select(*new.columns)
        return rows.withColumns({"change": F.lit("inserted"), "changed_columns": F.lit(None).cast("array<string>")})
    data = S.data_columns(after.table)
    joined = new.join(old.select("id", F.struct(*data).alias("_old")), "id", "left")
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in data]))
    is_new = F.col("_old").isNull()
    rows = joined.withColumns({"change": F.when(is_new, "inserted").otherwise("updated"), "changed_columns": F.when(~is_new, differing)})
    return rows.where(is_new | (F.size("changed_columns") > 0)).drop("_old")


def with_broken_columns(rows: DataFrame, table: str, tables: Tables) -> DataFrame:
    """Add broken_columns: the references of each row that name no row of ``tables``."""
    rows = rows.withColumn("_row", F.monotonically_increasing_id())
    broken = []
    for of, column, target in S.FOREIGN_KEYS:
        if of == table:
            known = tables[target].read().select(F.col("id").alias(column), F.lit(True).alias(f"_has_{column}"))
            rows = left_join_sparse(rows, known, column, "_row")
            broken.append((column, F.col(column).isNotNull() & F.col(f"_has_{column}").isNull()))
    order = S.SCHEMAS[table].names
    listed = [F.when(is_broken, F.lit(c)) for c, is_broken in sorted(broken, key=lambda b: order.index(b[0]))]
    found = F.array_compact(F.array(*listed)) if listed else F.array().cast("array<string>")
    return rows.withColumn("broken_columns", found).drop("_row", *[f"_has_{c}" for c, _ in broken])


def refresh_changes(spark: SparkSession, source_root: str, store_root: str) -> DataFrame:
    """Refresh the forum and list every row that this added or changed, and its references that lead nowhere.

    The rows with their new values are written beside the snapshot, under
    ``_changes/<table>``, for copies of the forum to load.
    """
    before, applied, after = _refreshed(spark, source_root, store_root)
    tag, reports = uuid.uuid4().hex, []
    for table in S.STATE_TABLES:
        rows = cut(with_broken_columns(changed_rows(before[table], applied[table]), table, after))
        after[table].store.write_side("changes", table, rows.select("change", *S.SCHEMAS[table].names), tag)
        is_link = table in S.LINK_TABLES
        keys = [(F.col(c) if (c == "id") != is_link else F.lit(None)).cast("long").alias(c) for c in ("id", "question_id", "user_id")]
        reports.append(rows.select(F.lit(table).alias("table_name"), "change", *keys, "changed_columns", "broken_columns"))
    return reduce(DataFrame.unionByName, reports)

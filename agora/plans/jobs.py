"""Write jobs: apply feeds to a snapshot store, quarantine rejects, resume where they stopped.

Each job reads the current version of its table from the store (or, on the
first run, the table as given under the source root), applies the feed
batches after the last one the store has applied, and commits the next
version.  Rejected batches' rows go to a quarantine folder and inserted rows'
(seq, id) pairs to an ids folder, both tagged with the run, before the commit.
A job stopped before its commit leaves the previous version current, and the
next run starts again at the first unapplied batch; its side outputs carry a
run tag that only committed versions name, so those of a stopped run can be
told apart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import schema as S
from agora.operators.integrity import integrity_report
from agora.operators.names import links
from agora.operators.reading import placed_replies
from agora.plans.imports import import_questions_by_name, import_replies_by_name
from agora.plans.layout import StoredTable
from agora.plans.links import new_link_rows
from agora.plans.store import SnapshotStore
from agora.sources import read_table

# The table that each import feed adds to.
IMPORTS = {"question_imports": "questions", "reply_imports": "replies"}


def applied_marks(store: SnapshotStore, table: str) -> dict:
    """What the current version of ``table`` has applied."""
    version = store.current(table)
    return dict(version.meta) if version else {}


def _pending(feed: DataFrame, meta: dict, key: str) -> tuple[DataFrame, int | None]:
    """Rows of the batches that are still to apply, and the last of these batches."""
    done = meta.get(key)
    rows = feed if done is None else feed.where(F.col("batch_id") > F.lit(int(done)))
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows, None if last is None else int(last)


def _set_aside(store: SnapshotStore, feed_name: str, last: int, quarantined: DataFrame, inserted: DataFrame | None) -> str:
    """Write the rows of rejected batches and the ids of new rows; returns the tag that the commit has to name."""
    tag = f"through-{last}-{uuid.uuid4().hex[:8]}"
    store.write_side("quarantine", feed_name, quarantined, tag)
    if inserted is not None:
        store.write_side("inserted_ids", feed_name, inserted, tag)
    return tag


def saved(
    current: StoredTable, meta: dict, source_root: str, feed_name: str, inserts: bool = True, updates: bool = True
) -> tuple[StoredTable, dict] | None:
    """The table and its marks after the pending batches of a save feed, not committed yet; None if there are none."""
    mode = "" if (inserts and updates) else ("_inserts" if inserts else "_updates")
    key = f"{feed_name}{mode}_through_batch"
    others = ("_inserts", "_updates") if not mode else ("",)
    store = current.store
    if any(f"{feed_name}{other}_through_batch" in meta for other in others):
        raise ValueError(f"{store.root} holds {feed_name} applied in another mode; the same saves would count twice")
    pending, last = _pending(read_table(store.spark, source_root, feed_name), meta, key)
    if last is None:
        return None
    out = current.apply(pending, inserts, updates)
    tag = _set_aside(store, feed_name, last, out.quarantined, out.inserted if inserts else None)
    return current.after(out), {**meta, key: last, "run_tag": tag}


def imported(
    current: StoredTable, meta: dict, source_root: str, feed_name: str, users: DataFrame, questions: DataFrame
) -> tuple[StoredTable, dict] | None:
    """The same for question_imports or reply_imports; names and bodies are looked up in ``users`` and ``questions``."""
    key = f"{feed_name}_through_batch"
    pending, last = _pending(read_table(current.store.spark, source_root, feed_name), meta, key)
    if last is None:
        return None
    if feed_name == "question_imports":
        out = import_questions_by_name(current.read(), users, pending)
    else:
        out = import_replies_by_name(current.read(), questions, users, pending)
    tag = _set_aside(current.store, feed_name, last, out.quarantined, out.inserted)
    return current.appended(out.added), {**meta, key: last, "run_tag": tag}


def run_saves(
    spark: SparkSession, source_root: str, store_root: str, feed_name: str, inserts: bool = True, updates: bool = True
) -> DataFrame:
    """Apply the save feed ``feed_name`` and return the committed table."""
    table = S.SAVE_FEEDS[feed_name]
    store = SnapshotStore(spark, store_root)
    current = StoredTable.current(store, table, source_root)
    found = saved(current, applied_marks(store, table), source_root, feed_name, inserts, updates)
    if found is not None:
        found[0].commit(found[1])
    return store.read(table) if store.current(table) else current.read()


def run_import(spark: SparkSession, source_root: str, store_root: str, feed_name: str) -> DataFrame:
    """Load question_imports or reply_imports, appending only the new rows."""
    table = IMPORTS[feed_name]
    store = SnapshotStore(spark, store_root)
    current = StoredTable.current(store, table, source_root)
    users, questions = (read_table(spark, source_root, t) for t in ("users", "questions"))
    found = imported(current, applied_marks(store, table), source_root, feed_name, users, questions)
    if found is not None:
        found[0].commit(found[1])
    return store.read(table) if store.current(table) else current.read()


def linked(current: StoredTable, meta: dict, feed: DataFrame, kind: str) -> DataFrame:
    """The actions of one kind in the link feed that no earlier run has appended to a link table."""
    fresh = feed.where(F.col("link") == kind)
    if meta.get("runs"):
        folders = [f"{current.store.root}/_appended_seqs/{r}/seqs" for r in meta["runs"]]
        fresh = fresh.join(current.store.spark.read.schema("seq bigint").parquet(*folders), "seq", "left_anti")
    return new_link_rows(fresh).select("question_id", "user_id")


def run_link_append(spark: SparkSession, source_root: str, store_root: str) -> DataFrame:
    """Append the link feed to question_follows and question_likes, each seq once across runs.

    Every run first records the seqs it appends under a run tag; each table's
    commit lists the run tags it includes.  A rerun skips, per table, the seqs
    of runs that table already includes, so a stop between the two table
    commits neither loses nor repeats an action.
    """
    store = SnapshotStore(spark, store_root)
    feed = read_table(spark, source_root, "link_appends")
    tag = uuid.uuid4().hex[:12]
    store.write_side("appended_seqs", tag, feed.select("seq").distinct(), "seqs")
    for table, kind in S.LINK_KINDS.items():
        current, meta = StoredTable.current(store, table, source_root), applied_marks(store, table)
        current.appended(linked(current, meta, feed, kind)).commit({**meta, "runs": [*meta.get("runs", []), tag]})
    return links(store.read("question_follows"), store.read("question_likes"))


PLACED_REPLIES = "id bigint, body string, question_id bigint, parent_id bigint, user_id bigint, position bigint, depth bigint, last_position bigint"


def stored_discussions(spark: SparkSession, source_root: str, store_root: str) -> DataFrame:
    """The replies in reading order with their intervals, built when they are first asked for or the replies have changed."""
    store = SnapshotStore(spark, store_root)
    replies = StoredTable.current(store, "replies", source_root)
    version = store.current("placed_replies")
    if version is None or version.meta["built_from"] != list(replies.folders):
        store.commit("placed_replies", placed_replies(replies.read()), meta={"built_from": list(replies.folders)})
    return store.read("placed_replies", PLACED_REPLIES)


class SnapshotRejected(RuntimeError):
    """The tables break a required value or a primary key; the snapshot was not published."""


def ingest_snapshot(spark: SparkSession, source_root: str, store_root: str, fail: bool = False) -> DataFrame:
    """Validate the five state tables and publish them as the next snapshot when they pass.

    Returns the integrity report.  NULLs in required columns or repeated ids
    block publishing (the previous snapshot stays current); orphan references
    are only reported.
    """
    tables = {t: read_table(spark, source_root, t) for t in S.STATE_TABLES}
    report = integrity_report(tables).cache()
    blocking = report.where(F.col("check_name").isin("not_null", "primary_key") & (F.col("violations") > 0)).count()
    if blocking:
        if fail:
            raise SnapshotRejected(f"{blocking} blocking checks failed")
        return report
    SnapshotStore(spark, store_root).publish(tables, meta={"source": source_root})
    return report

"""Jobs that clean the forum's tables and publish the result as one snapshot.

One merges questions that were posted again, the other removes rows whose
references lead nowhere.  Both write what they changed beside the snapshot, so
that it can be looked up or undone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions.joins import left_join_sparse
from agora.functions.lineage import cut
from agora.plans.store import SnapshotStore
from agora.sources import read_table


def reposted_questions(questions: DataFrame) -> DataFrame:
    """(question_id, kept_id) of every question whose exact body an earlier id already has."""
    first = questions.groupBy("body").agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return questions.join(first, "body").where("id != kept_id").select(F.col("id").alias("question_id"), "kept_id")


def moved(rows: DataFrame, reposts: DataFrame) -> DataFrame:
    """``rows`` with the question_id of the question that theirs was merged into."""
    return rows.join(reposts, "question_id", "left").withColumn("question_id", F.coalesce("kept_id", "question_id")).select(*rows.columns)


def merge_reposted_questions(spark: SparkSession, source_root: str, store_root: str) -> DataFrame:
    """Merge questions with equal bodies into the one with the lowest id, and publish the changed tables.

    Replies, follows and likes move along; none is dropped.  Returns one row
    per question left, with how many went into it and its counts after the merge.
    """
    questions = read_table(spark, source_root, "questions")
    reposts = cut(reposted_questions(questions))
    store = SnapshotStore(spark, store_root)
    store.write_side("merged", "questions", reposts, uuid.uuid4().hex)
    left = questions.join(reposts, questions["id"] == reposts["question_id"], "left_anti")
    links = ("replies", "question_follows", "question_likes")
    store.publish({"questions": left, **{t: moved(read_table(spark, source_root, t), reposts) for t in links}})

    out = store.read("questions").select("id", "title", "author_id")
    counted = {"merged": reposts.select(F.col("kept_id").alias("id"))}
    counted |= {n: store.read(t).select(F.col("question_id").alias("id")) for n, t in zip(("num_replies", "num_follows", "num_likes"), links, strict=True)}
    for name, rows in counted.items():
        out = out.join(rows.groupBy("id").agg(F.count(F.lit(1)).alias(name)), "id", "left")
    return out.na.fill(0, list(counted))


# Expected-result SQL (DuckDB).
MERGE_REPOSTED_QUESTIONS_SQL = """
WITH went AS (SELECT id, min(id) OVER (PARTITION BY body) AS kept FROM questions)
SELECT q.id, q.title, q.author_id,
       (SELECT count(*) FROM went w WHERE w.kept = q.id) - 1 AS merged,
       (SELECT count(*) FROM replies r JOIN went w ON w.id = r.question_id WHERE w.kept = q.id) AS num_replies,
       (SELECT count(*) FROM question_follows f JOIN went w ON w.id = f.question_id WHERE w.kept = q.id) AS num_follows,
       (SELECT count(*) FROM question_likes l JOIN went w ON w.id = l.question_id WHERE w.kept = q.id) AS num_likes
FROM questions q JOIN went USING (id) WHERE went.kept = q.id
"""


def _referring(rows: DataFrame, column: str, known: DataFrame, spread: str) -> DataFrame:
    """Add ``_<column>``: true if the reference is NULL or names a row of ``known`` (id), else false."""
    ids = known.select(F.col("id").alias(column), F.lit(True).alias("_found"))
    found = left_join_sparse(rows, ids, column, spread)
    return found.withColumn(f"_{column}", F.col(column).isNull() | F.col("_found").isNotNull()).drop("_found")


def fallen_replies(replies: DataFrame) -> DataFrame:
    """Ids of replies that fall: those marked ``falls`` and all replies below them.

    Pointers up the threads double in length each round, until they meet a
    reply that falls or a top-level one.  A round that settles no reply leaves
    only circles without a fallen member, and what hangs below these.
    """
    fallen = replies.where("falls").select("id")
    state = cut(replies.select("id", "falls", F.when(~F.col("falls"), F.col("parent_id")).alias("up")))
    open_before = None
    while True:
        waiting = state.where("up IS NOT NULL")
        n_open = waiting.count()
        if n_open in (0, open_before):
            return fallen
        above = state.select(F.col("id").alias("up"), F.col("falls").alias("_falls"), F.col("up").alias("_up"))
        stepped = waiting.select("id", "up").join(above, "up").select("id", F.col("_falls").alias("falls"), F.col("_up").alias("up"))
        state = cut(state.where("up IS NULL").unionByName(stepped))
        fallen, open_before = state.where("falls").select("id"), n_open


def enforce_foreign_keys(spark: SparkSession, source_root: str, store_root: str) -> DataFrame:
    """Publish the forum without rows whose references lead nowhere, and return the removed rows.

    A removed question takes its replies and links along, a removed reply all
    replies below it.  ``cascaded`` tells these from rows that name an absent
    id themselves.  The removed rows are also kept in the store's quarantine.
    """
    t = {name: read_table(spark, source_root, name) for name in S.STATE_TABLES}
    questions = cut(_referring(t["questions"], "author_id", t["users"], "id"))
    clean_questions = questions.where("_author_id")

    replies = t["replies"]
    for column, known in (("user_id", t["users"]), ("question_id", t["questions"]), ("parent_id", t["replies"])):
        replies = _referring(replies, column, known, "id")
    replies = replies.withColumn("_direct", ~(F.col("_user_id") & F.col("_question_id") & F.col("_parent_id")))
    lost_questions = questions.where("NOT _author_id").select(F.col("id").alias("question_id"), F.lit(True).alias("_lost"))
    replies = cut(replies.join(lost_questions, "question_id", "left").withColumn("falls", F.col("_direct") | F.col("_lost").isNotNull()))
    fallen = fallen_replies(replies)

    clean = {"users": t["users"], "questions": clean_questions, "replies": replies.join(fallen, "id", "left_anti")}
    removed = [
        questions.where("NOT _author_id").select(F.lit("questions").alias("table_name"), "id", F.lit(None).cast("long").alias("question_id"), F.col("author_id").alias("user_id"), F.lit(False).alias("cascaded")),
        replies.join(fallen, "id", "left_semi").select(F.lit("replies").alias("table_name"), "id", "question_id", "user_id", (~F.col("_direct")).alias("cascaded")),
    ]
    for name in ("question_follows", "question_likes"):
        links = _referring(_referring(t[name], "user_id", t["users"], "question_id"), "question_id", t["questions"], "user_id")
        links = links.join(lost_questions, "question_id", "left").withColumn("_direct", ~(F.col("_user_id") & F.col("_question_id")))
        falls = F.col("_direct") | F.col("_lost").isNotNull()
        clean[name] = links.where(~falls)
        removed.append(links.where(falls).select(F.lit(name).alias("table_name"), F.lit(None).cast("long").alias("id"), "question_id", "user_id", (~F.col("_direct")).alias("cascaded")))

    out = removed[0]
    for rows in removed[1:]:
        out = out.unionByName(rows)
    store, tag = SnapshotStore(spark, store_root), uuid.uuid4().hex
    out = cut(out)
    store.write_side("quarantine", "foreign_keys", out, tag)
    store.publish({name: rows.select(*t[name].columns) for name, rows in clean.items()})
    return out


# Expected-result SQL (DuckDB).
ENFORCE_FOREIGN_KEYS_SQL = """
WITH RECURSIVE lost AS (
    SELECT id FROM questions WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT id FROM users)
), marked AS (
    SELECT *, coalesce(user_id NOT IN (SELECT id FROM users), false)
           OR coalesce(question_id NOT IN (SELECT id FROM questions), false)
           OR coalesce(parent_id NOT IN (SELECT id FROM replies), false) AS direct
    FROM replies
), fallen AS (
    SELECT id FROM marked WHERE direct OR question_id IN (SELECT id FROM lost)
    UNION SELECT r.id FROM replies r JOIN fallen f ON r.parent_id = f.id
), links AS (
    SELECT 'question_follows' AS table_name, question_id, user_id FROM question_follows
    UNION ALL SELECT 'question_likes', question_id, user_id FROM question_likes
), marked_links AS (
    SELECT *, coalesce(user_id NOT IN (SELECT id FROM users), false)
           OR coalesce(question_id NOT IN (SELECT id FROM questions), false) AS direct
    FROM links
)
SELECT 'questions' AS table_name, id, NULL::BIGINT AS question_id, author_id AS user_id, false AS cascaded
FROM questions WHERE id IN (SELECT id FROM lost)
UNION ALL SELECT 'replies', id, question_id, user_id, NOT direct FROM marked WHERE id IN (SELECT id FROM fallen)
UNION ALL SELECT table_name, NULL, question_id, user_id, NOT direct FROM marked_links
WHERE direct OR question_id IN (SELECT id FROM lost)
"""

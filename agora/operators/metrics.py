"""Counts, averages, rankings and per-entity summaries.

Link tables are aggregated before they meet another table: a group-by on the
question or user id is partially aggregated in every map task, so a question
holding a tenth of all likes costs one partial count per task, not a hot
shuffle partition.  Zero counts are kept by left-joining the aggregate onto
the entity table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.ranking import TOP_K_LIMIT, top_n
from agora.operators.lookups import rows_with
from agora.operators.relations import prefixed


def counts_by(df: DataFrame, key_col: str, alias: str, out: str) -> DataFrame:
    """Row counts of ``df`` per ``key_col``, as (``alias``, ``out``)."""
    return df.groupBy(F.col(key_col).alias(alias)).agg(F.count(F.lit(1)).alias(out))


def with_count(entities: DataFrame, counts: DataFrame, out: str, key: str = "id") -> DataFrame:
    """Left-join a count table onto entities, zeros for no match."""
    return entities.join(counts, key, "left").withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("bigint"))


def num_likes_for_question(likes: DataFrame, k: int | None) -> DataFrame:
    """Exactly one row: the like rows of question ``k`` (0 if none or NULL key)."""
    return rows_with(likes, "question_id", k).agg(F.count(F.lit(1)).cast("bigint").alias("num_likes"))


def question_num_likes(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """Like count of every question, zeros kept; likes of unknown questions give nothing."""
    return with_count(questions.select("id"), counts_by(likes, "question_id", "id", "num_likes"), "num_likes")


def _karma_parts(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """Per author: questions written (N) and likes received on them (L)."""
    liked = with_count(questions.select("id", "author_id"), counts_by(likes, "question_id", "id", "n"), "n")
    return liked.groupBy(F.col("author_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("questions_written"), F.sum("n").cast("bigint").alias("likes_received")
    )


def _karma(likes_col: str = "likes_received", written_col: str = "questions_written"):
    return F.when(F.col(written_col) > 0, F.col(likes_col).cast("double") / F.col(written_col).cast("double"))


def user_average_karma(users: DataFrame, questions: DataFrame, likes: DataFrame) -> DataFrame:
    """Likes received per question written, for every user; NULL when they wrote none."""
    parts = _karma_parts(questions, likes)
    return users.select(F.col("id").alias("user_id")).join(parts, "user_id", "left").select(
        "user_id", _karma().alias("average_karma")
    )


def _rank_then_describe(
    ids_with_count: DataFrame, entities: DataFrame, n: int | None, count_col: str, columns: list[str]
) -> DataFrame:
    """Rank (id, count) rows, then join the entity columns back for the ranked rows only.

    Ranking runs on two narrow columns; long text (titles, bodies) is read
    back only for the winners.  For a bounded n the winners are at most n
    rows, which is the size bound that allows broadcasting them.
    """
    ranked = top_n(ids_with_count, n, count_col, "id")
    bounded = n is None or 0 <= int(n) <= TOP_K_LIMIT
    return (F.broadcast(ranked) if bounded else ranked).join(entities, "id", "inner").select("rank", *columns).orderBy("rank")


def most_followed_questions(questions: DataFrame, follows: DataFrame, n: int | None = 10) -> DataFrame:
    """The n questions with the most follow rows, ties to the lower id; negative n ranks all."""
    counted = with_count(questions.select("id"), counts_by(follows, "question_id", "id", "num_follows"), "num_follows")
    return _rank_then_describe(
        counted, questions, n, "num_follows", ["id", "title", "body", "author_id", "num_follows"]
    )


def most_liked_questions(questions: DataFrame, likes: DataFrame, n: int | None = 10) -> DataFrame:
    """The n questions with the most like rows, ties to the lower id; negative n ranks all."""
    counted = with_count(questions.select("id"), counts_by(likes, "question_id", "id", "num_likes"), "num_likes")
    return _rank_then_describe(counted, questions, n, "num_likes", ["id", "title", "body", "author_id", "num_likes"])


def most_replied_questions(questions: DataFrame, replies: DataFrame, n: int | None = 10) -> DataFrame:
    """The n questions with the most replies at any depth, ties to the lower id."""
    counted = with_count(questions.select("id"), counts_by(replies, "question_id", "id", "num_replies"), "num_replies")
    return _rank_then_describe(counted, questions, n, "num_replies", ["id", "title", "author_id", "num_replies"])


def unanswered_questions(questions: DataFrame, users: DataFrame, replies: DataFrame) -> DataFrame:
    """Questions without any reply, with their author's names (NULL when unknown).

    Reply question ids are made distinct before the anti join (partially in
    every map task), so a question holding most replies is one row per task
    on the side that the join cannot split.
    """
    answered = replies.select(F.col("question_id").alias("id")).distinct()
    open_questions = questions.join(answered, "id", "left_anti")
    authors = prefixed(users, "author", "author_id", ["fname", "lname"])
    return open_questions.join(authors, "author_id", "left").select(
        "id", "title", "author_id", "author_fname", "author_lname"
    )


def question_follow_conversion(questions: DataFrame, follows: DataFrame, likes: DataFrame) -> DataFrame:
    """Per question: distinct followers, how many of them also liked it, and that share.

    Follow and like pairs are made distinct first and matched on the pair
    (question, user), so a hot question is never a hot join key.  The share
    is NULL for questions nobody follows.
    """
    followed = follows.select("question_id", "user_id").distinct()
    liked = likes.select("question_id", "user_id").distinct().withColumn("_liked", F.lit(1))
    pairs = followed.join(liked, ["question_id", "user_id"], "left")
    per_q = pairs.groupBy(F.col("question_id").alias("id")).agg(
        F.count(F.lit(1)).alias("followers"), F.count("_liked").alias("followers_who_liked")
    )
    out = questions.select("id").join(per_q, "id", "left")
    out = out.withColumn("followers", F.coalesce("followers", F.lit(0)).cast("bigint")).withColumn(
        "followers_who_liked", F.coalesce("followers_who_liked", F.lit(0)).cast("bigint")
    )
    return out.select(
        "id", "followers", "followers_who_liked",
        F.when(F.col("followers") > 0, F.col("followers_who_liked") / F.col("followers")).alias("like_share"),
    )


def question_summary(
    questions: DataFrame, users: DataFrame, likes: DataFrame, follows: DataFrame, replies: DataFrame
) -> DataFrame:
    """One wide row per question: author names and counts of likes, follows, replies and root replies."""
    reply_counts = replies.groupBy(F.col("question_id").alias("id")).agg(
        F.count(F.lit(1)).alias("num_replies"),
        F.count(F.when(F.col("parent_id").isNull(), F.lit(1))).alias("num_root_replies"),
    )
    authors = prefixed(users, "author", "author_id", ["fname", "lname"])
    out = questions.select("id", "author_id").join(authors, "author_id", "left")
    out = with_count(out, counts_by(likes, "question_id", "id", "num_likes"), "num_likes")
    out = with_count(out, counts_by(follows, "question_id", "id", "num_follows"), "num_follows")
    out = out.join(reply_counts, "id", "left")
    for c in ("num_replies", "num_root_replies"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out.select(
        "id", "author_id", "author_fname", "author_lname", "num_likes", "num_follows", "num_replies", "num_root_replies"
    )


def user_activity_summary(
    users: DataFrame, questions: DataFrame, replies: DataFrame, follows: DataFrame, likes: DataFrame
) -> DataFrame:
    """One row per user: what they wrote, followed and liked, likes received and average karma."""
    out = users.select(F.col("id").alias("user_id"))
    out = out.join(_karma_parts(questions, likes), "user_id", "left")
    out = with_count(out, counts_by(replies, "user_id", "user_id", "replies_written"), "replies_written", "user_id")
    out = with_count(out, counts_by(follows, "user_id", "user_id", "follows_made"), "follows_made", "user_id")
    out = with_count(out, counts_by(likes, "user_id", "user_id", "likes_given"), "likes_given", "user_id")
    out = out.withColumn("questions_written", F.coalesce("questions_written", F.lit(0)).cast("bigint"))
    out = out.withColumn("likes_received", F.coalesce("likes_received", F.lit(0)).cast("bigint"))
    return out.select(
        "user_id", "questions_written", "replies_written", "follows_made", "likes_given", "likes_received",
        _karma().alias("average_karma"),
    )


def top_karma_users(users: DataFrame, questions: DataFrame, likes: DataFrame, n: int | None = 10) -> DataFrame:
    """The n users with the highest average karma among those who wrote a question.

    Karma is compared as an exact fraction: the sort key is a DECIMAL(38,18)
    quotient, which separates any two distinct fractions whose denominators
    multiply to less than 10^18, where a double would not.
    """
    parts = _karma_parts(questions, likes).where(F.col("questions_written") > 0)
    named = users.select(F.col("id").alias("user_id"), "fname", "lname").join(parts, "user_id", "inner")
    keyed = named.withColumn(
        "_key", F.col("likes_received").cast("decimal(20,0)") / F.col("questions_written").cast("decimal(20,0)")
    )
    return top_n(keyed, n, "_key", "user_id").select(
        "rank", "user_id", "fname", "lname", _karma().alias("average_karma"), "questions_written"
    )


# Expected-result SQL (DuckDB) for the default parameters.
NUM_LIKES_FOR_QUESTION_SQL = "SELECT COUNT(*) AS num_likes FROM question_likes WHERE question_id = 3"
QUESTION_NUM_LIKES_SQL = (
    "SELECT q.id, COALESCE(c.n, 0) AS num_likes FROM questions q "
    "LEFT JOIN (SELECT question_id, COUNT(*) AS n FROM question_likes GROUP BY question_id) c ON q.id = c.question_id"
)
USER_AVERAGE_KARMA_SQL = """
WITH lc AS (SELECT question_id, COUNT(*) AS n FROM question_likes GROUP BY question_id),
     per AS (SELECT q.author_id, COUNT(*) AS nq, SUM(COALESCE(lc.n, 0)) AS nl
             FROM questions q LEFT JOIN lc ON q.id = lc.question_id GROUP BY q.author_id)
SELECT u.id AS user_id, CASE WHEN per.nq > 0 THEN per.nl::DOUBLE / per.nq END AS average_karma
FROM users u LEFT JOIN per ON u.id = per.author_id
"""
MOST_FOLLOWED_QUESTIONS_SQL = """
WITH c AS (SELECT question_id, COUNT(*) AS n FROM question_follows GROUP BY question_id),
     s AS (SELECT q.*, COALESCE(c.n, 0) AS num_follows FROM questions q LEFT JOIN c ON q.id = c.question_id)
SELECT ROW_NUMBER() OVER (ORDER BY num_follows DESC, id) AS rank, id, title, body, author_id, num_follows
FROM s ORDER BY num_follows DESC, id LIMIT 10
"""
MOST_LIKED_QUESTIONS_SQL = """
WITH c AS (SELECT question_id, COUNT(*) AS n FROM question_likes GROUP BY question_id),
     s AS (SELECT q.*, COALESCE(c.n, 0) AS num_likes FROM questions q LEFT JOIN c ON q.id = c.question_id)
SELECT ROW_NUMBER() OVER (ORDER BY num_likes DESC, id) AS rank, id, title, body, author_id, num_likes
FROM s ORDER BY num_likes DESC, id LIMIT 10
"""
MOST_REPLIED_QUESTIONS_SQL = """
WITH c AS (SELECT question_id, COUNT(*) AS n FROM replies GROUP BY question_id),
     s AS (SELECT q.id, q.title, q.author_id, COALESCE(c.n, 0) AS num_replies
           FROM questions q LEFT JOIN c ON q.id = c.question_id)
SELECT ROW_NUMBER() OVER (ORDER BY num_replies DESC, id) AS rank, id, title, author_id, num_replies
FROM s ORDER BY num_replies DESC, id LIMIT 10
"""
UNANSWERED_QUESTIONS_SQL = """
SELECT q.id, q.title, q.author_id, u.fname AS author_fname, u.lname AS author_lname
FROM questions q LEFT JOIN users u ON q.author_id = u.id
WHERE NOT EXISTS (SELECT 1 FROM replies r WHERE r.question_id = q.id)
"""
QUESTION_FOLLOW_CONVERSION_SQL = """
WITH f AS (SELECT DISTINCT question_id, user_id FROM question_follows),
     l AS (SELECT DISTINCT question_id, user_id FROM question_likes),
     c AS (SELECT f.question_id, COUNT(*) AS followers, COUNT(l.user_id) AS liked
           FROM f LEFT JOIN l ON f.question_id = l.question_id AND f.user_id = l.user_id GROUP BY f.question_id)
SELECT q.id, COALESCE(c.followers, 0) AS followers, COALESCE(c.liked, 0) AS followers_who_liked,
       CASE WHEN c.followers > 0 THEN c.liked::DOUBLE / c.followers END AS like_share
FROM questions q LEFT JOIN c ON q.id = c.question_id
"""
QUESTION_SUMMARY_SQL = """
WITH l AS (SELECT question_id, COUNT(*) AS n FROM question_likes GROUP BY question_id),
     f AS (SELECT question_id, COUNT(*) AS n FROM question_follows GROUP BY question_id),
     r AS (SELECT question_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE parent_id IS NULL) AS roots
           FROM replies GROUP BY question_id)
SELECT q.id, q.author_id, u.fname AS author_fname, u.lname AS author_lname,
       COALESCE(l.n, 0) AS num_likes, COALESCE(f.n, 0) AS num_follows,
       COALESCE(r.n, 0) AS num_replies, COALESCE(r.roots, 0) AS num_root_replies
FROM questions q LEFT JOIN users u ON q.author_id = u.id LEFT JOIN l ON q.id = l.question_id
LEFT JOIN f ON q.id = f.question_id LEFT JOIN r ON q.id = r.question_id
"""
USER_ACTIVITY_SUMMARY_SQL = """
WITH lc AS (SELECT question_id, COUNT(*) AS n FROM question_likes GROUP BY question_id),
     qw AS (SELECT q.author_id, COUNT(*) AS nq, SUM(COALESCE(lc.n, 0)) AS nl
            FROM questions q LEFT JOIN lc ON q.id = lc.question_id GROUP BY q.author_id),
     rw AS (SELECT user_id, COUNT(*) AS n FROM replies GROUP BY user_id),
     fm AS (SELECT user_id, COUNT(*) AS n FROM question_follows GROUP BY user_id),
     lg AS (SELECT user_id, COUNT(*) AS n FROM question_likes GROUP BY user_id)
SELECT u.id AS user_id, COALESCE(qw.nq, 0) AS questions_written, COALESCE(rw.n, 0) AS replies_written,
       COALESCE(fm.n, 0) AS follows_made, COALESCE(lg.n, 0) AS likes_given, COALESCE(qw.nl, 0) AS likes_received,
       CASE WHEN qw.nq > 0 THEN qw.nl::DOUBLE / qw.nq END AS average_karma
FROM users u LEFT JOIN qw ON u.id = qw.author_id LEFT JOIN rw ON u.id = rw.user_id
LEFT JOIN fm ON u.id = fm.user_id LEFT JOIN lg ON u.id = lg.user_id
"""
TOP_KARMA_USERS_SQL = """
WITH lc AS (SELECT question_id, COUNT(*) AS n FROM question_likes GROUP BY question_id),
     qw AS (SELECT q.author_id, COUNT(*) AS nq, SUM(COALESCE(lc.n, 0)) AS nl
            FROM questions q LEFT JOIN lc ON q.id = lc.question_id GROUP BY q.author_id),
     k AS (SELECT u.id AS user_id, u.fname, u.lname, qw.nl, qw.nq FROM users u JOIN qw ON u.id = qw.author_id)
SELECT ROW_NUMBER() OVER (ORDER BY nl::DOUBLE / nq DESC, user_id) AS rank,
       user_id, fname, lname, nl::DOUBLE / nq AS average_karma, nq AS questions_written
FROM k ORDER BY rank LIMIT 10
"""

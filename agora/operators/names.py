"""Ambiguity and repetition reports: shared names, repeated bodies, repeated links, self-likes.

Text compares exactly (binary collation): case, blanks and Unicode form all
matter, so 'Ada' and 'ada', or NFC and NFD spellings, are different values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def users_sharing_names(users: DataFrame) -> DataFrame:
    """(fname, lname) pairs held by two or more users, with how many and the lowest id."""
    return (
        users.groupBy("fname", "lname")
        .agg(F.count(F.lit(1)).alias("num_users"), F.min("id").alias("lowest_id"))
        .where(F.col("num_users") > 1)
    )


def author_by_first_name(users: DataFrame) -> DataFrame:
    """Each distinct first name with the lowest id holding it: the user an import by name picks."""
    return users.groupBy("fname").agg(F.min("id").alias("user_id"), F.count(F.lit(1)).alias("num_users"))


def repeated_question_bodies(questions: DataFrame) -> DataFrame:
    """Bodies held by two or more questions, with the lowest id: the question an import by body picks."""
    return (
        questions.groupBy("body")
        .agg(F.count(F.lit(1)).alias("num_questions"), F.min("id").alias("lowest_id"))
        .where(F.col("num_questions") > 1)
    )


def links(follows: DataFrame, likes: DataFrame) -> DataFrame:
    """Both link tables as one multiset of (link, question_id, user_id)."""
    return follows.select(F.lit("follow").alias("link"), "question_id", "user_id").unionByName(
        likes.select(F.lit("like").alias("link"), "question_id", "user_id")
    )


def repeated_links(follows: DataFrame, likes: DataFrame) -> DataFrame:
    """(link, question_id, user_id) stored two or more times in its own table."""
    return (
        links(follows, likes)
        .groupBy("link", "question_id", "user_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def self_likes(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """Like pairs where the liker wrote the question, with how many such rows.

    Likes are counted per pair before the join, and the join matches on the
    pair (question id, author id), so a hot question does not make a hot key.
    """
    pairs = likes.groupBy("question_id", "user_id").agg(F.count(F.lit(1)).alias("copies"))
    own = questions.select(F.col("id").alias("question_id"), F.col("author_id").alias("user_id"))
    return pairs.join(own, ["question_id", "user_id"], "left_semi").select("question_id", "user_id", "copies")


# Expected-result SQL (DuckDB).
USERS_SHARING_NAMES_SQL = (
    "SELECT fname, lname, COUNT(*) AS num_users, MIN(id) AS lowest_id FROM users GROUP BY fname, lname HAVING COUNT(*) > 1"
)
AUTHOR_BY_FIRST_NAME_SQL = "SELECT fname, MIN(id) AS user_id, COUNT(*) AS num_users FROM users GROUP BY fname"
REPEATED_QUESTION_BODIES_SQL = (
    "SELECT body, COUNT(*) AS num_questions, MIN(id) AS lowest_id FROM questions GROUP BY body HAVING COUNT(*) > 1"
)
REPEATED_LINKS_SQL = """
SELECT link, question_id, user_id, COUNT(*) AS copies FROM (
  SELECT 'follow' AS link, question_id, user_id FROM question_follows
  UNION ALL SELECT 'like', question_id, user_id FROM question_likes)
GROUP BY link, question_id, user_id HAVING COUNT(*) > 1
"""
SELF_LIKES_SQL = """
SELECT l.question_id, l.user_id, COUNT(*) AS copies FROM question_likes l
WHERE EXISTS (SELECT 1 FROM questions q WHERE q.id = l.question_id AND q.author_id = l.user_id)
GROUP BY l.question_id, l.user_id
"""

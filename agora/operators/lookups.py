"""Point lookups and single-key filters.

Each lookup is a filter on a column of one table with the key as a literal,
so Catalyst pushes it into the Parquet scan (row groups whose statistics
exclude the key are skipped).  A NULL key matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_with(df: DataFrame, column: str, k: int | None) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals ``k``; none for a NULL key."""
    if k is None:
        return df.where(F.lit(False))
    return df.where(F.col(column) == F.lit(int(k)).cast("bigint"))


def user_by_id(users: DataFrame, k: int | None) -> DataFrame:
    return rows_with(users, "id", k)


def question_by_id(questions: DataFrame, k: int | None) -> DataFrame:
    return rows_with(questions, "id", k)


def reply_by_id(replies: DataFrame, k: int | None) -> DataFrame:
    return rows_with(replies, "id", k)


def questions_by_author(questions: DataFrame, k: int | None) -> DataFrame:
    return rows_with(questions, "author_id", k)


def replies_by_user(replies: DataFrame, k: int | None) -> DataFrame:
    return rows_with(replies, "user_id", k)


def replies_by_question(replies: DataFrame, k: int | None) -> DataFrame:
    """Every reply of one question at any depth, whatever its parent."""
    return rows_with(replies, "question_id", k)


def user_by_name(users: DataFrame, fname: str | None, lname: str | None) -> DataFrame:
    """The user with exactly this first and last name, lowest id first; at most one row.

    Text compares byte for byte: case, blanks and Unicode form matter.
    """
    if fname is None or lname is None:
        return users.where(F.lit(False))
    matches = users.where((F.col("fname") == F.lit(fname)) & (F.col("lname") == F.lit(lname)))
    return matches.orderBy(F.col("id").asc_nulls_last()).limit(1)


# Expected-result SQL (DuckDB, over views named like the tables) for the default keys.
USER_BY_ID_SQL = "SELECT id, fname, lname FROM users WHERE id = 1"
QUESTION_BY_ID_SQL = "SELECT id, title, body, author_id FROM questions WHERE id = 2"
REPLY_BY_ID_SQL = "SELECT id, body, question_id, parent_id, user_id FROM replies WHERE id = 11"
QUESTIONS_BY_AUTHOR_SQL = "SELECT id, title, body, author_id FROM questions WHERE author_id = 1"
REPLIES_BY_USER_SQL = "SELECT id, body, question_id, parent_id, user_id FROM replies WHERE user_id = 1"
REPLIES_BY_QUESTION_SQL = "SELECT id, body, question_id, parent_id, user_id FROM replies WHERE question_id = 2"
USER_BY_NAME_SQL = (
    "SELECT id, fname, lname FROM users WHERE fname = 'Rílarolo' AND lname = 'Cheivanuth' ORDER BY id LIMIT 1"
)

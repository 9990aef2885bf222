"""Joins from one key through a link table (follows or likes).

The link row is filtered by the key first (pushed into the scan), then joined
to the entity table.  Every matching link row gives one output row: repeated
pairs repeat, and links to unknown entities drop out of the inner join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.lookups import rows_with


def _through(links: DataFrame, key_col: str, k: int | None, target_col: str, entities: DataFrame) -> DataFrame:
    hits = rows_with(links, key_col, k).select(F.col(target_col).alias("id"))
    return hits.join(entities, "id", "inner").select(*entities.columns)


def followers_for_question(follows: DataFrame, users: DataFrame, k: int | None) -> DataFrame:
    """Users following question ``k``, once per follow row."""
    return _through(follows, "question_id", k, "user_id", users)


def followed_questions_for_user(follows: DataFrame, questions: DataFrame, k: int | None) -> DataFrame:
    """Questions that user ``k`` follows, once per follow row."""
    return _through(follows, "user_id", k, "question_id", questions)


def likers_for_question(likes: DataFrame, users: DataFrame, k: int | None) -> DataFrame:
    """Users who liked question ``k``, once per like row."""
    return _through(likes, "question_id", k, "user_id", users)


def liked_questions_for_user(likes: DataFrame, questions: DataFrame, k: int | None) -> DataFrame:
    """Questions that user ``k`` liked, once per like row."""
    return _through(likes, "user_id", k, "question_id", questions)


# Expected-result SQL (DuckDB) for the default keys.
FOLLOWERS_FOR_QUESTION_SQL = (
    "SELECT u.id, u.fname, u.lname FROM question_follows f JOIN users u ON f.user_id = u.id WHERE f.question_id = 1"
)
FOLLOWED_QUESTIONS_FOR_USER_SQL = (
    "SELECT q.id, q.title, q.body, q.author_id FROM question_follows f JOIN questions q ON f.question_id = q.id "
    "WHERE f.user_id = 1"
)
LIKERS_FOR_QUESTION_SQL = (
    "SELECT u.id, u.fname, u.lname FROM question_likes l JOIN users u ON l.user_id = u.id WHERE l.question_id = 3"
)
LIKED_QUESTIONS_FOR_USER_SQL = (
    "SELECT q.id, q.title, q.body, q.author_id FROM question_likes l JOIN questions q ON l.question_id = q.id "
    "WHERE l.user_id = 1"
)

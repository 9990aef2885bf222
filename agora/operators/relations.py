"""Relationship joins for whole tables of receivers.

To-many relationships (a user's questions, a question's likers) are inner
joins; to-one relationships (a question's author, a reply's parent) are left
joins, so a missing target shows as NULL columns.  Columns of the target are
renamed with a prefix before joining, so shared names such as ``body`` or
``user_id`` never collide.  Links are joined so that a question or user with
very many of them is dealt to several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.joins import join_hot, left_join_sparse


def prefixed(df: DataFrame, prefix: str, key_alias: str, columns: list[str]) -> DataFrame:
    """``df`` keyed by its id as ``key_alias``, with ``columns`` renamed ``<prefix>_<column>``."""
    return df.select(F.col("id").alias(key_alias), *[F.col(c).alias(f"{prefix}_{c}") for c in columns])


def ids(df: DataFrame, alias: str) -> DataFrame:
    return df.select(F.col("id").alias(alias))


def user_authored_questions(users: DataFrame, questions: DataFrame) -> DataFrame:
    """Each question whose author is a known user: author_id, id, title, body."""
    return questions.join(ids(users, "author_id"), "author_id", "left_semi").select("author_id", "id", "title", "body")


def user_authored_replies(users: DataFrame, replies: DataFrame) -> DataFrame:
    """Each reply whose author is a known user: user_id, id, body, question_id, parent_id."""
    return replies.join(ids(users, "user_id"), "user_id", "left_semi").select(
        "user_id", "id", "body", "question_id", "parent_id"
    )


def _user_questions(users: DataFrame, links: DataFrame, questions: DataFrame) -> DataFrame:
    known = join_hot(links, ids(users, "user_id"), "user_id", "question_id", "left_semi")
    target = prefixed(questions, "question", "question_id", ["title", "body", "author_id"])
    return join_hot(known, target, "question_id", "user_id").select(
        "user_id", "question_id", "question_title", "question_body", "question_author_id"
    )


def user_followed_questions(users: DataFrame, follows: DataFrame, questions: DataFrame) -> DataFrame:
    """One row per follow row naming a known user and a known question."""
    return _user_questions(users, follows, questions)


def user_liked_questions(users: DataFrame, likes: DataFrame, questions: DataFrame) -> DataFrame:
    """One row per like row naming a known user and a known question."""
    return _user_questions(users, likes, questions)


def question_author(questions: DataFrame, users: DataFrame) -> DataFrame:
    """Every question with its author's names, NULL when the author is unknown."""
    authors = prefixed(users, "author", "author_id", ["fname", "lname"])
    return questions.select("id", "author_id").join(authors, "author_id", "left").select(
        "id", "author_id", "author_fname", "author_lname"
    )


def question_replies(questions: DataFrame, replies: DataFrame) -> DataFrame:
    """Every reply of a known question, at any depth."""
    return replies.join(ids(questions, "question_id"), "question_id", "left_semi").select(
        "question_id", "id", "body", "parent_id", "user_id"
    )


def _question_users(questions: DataFrame, links: DataFrame, users: DataFrame) -> DataFrame:
    known = join_hot(links, ids(questions, "question_id"), "question_id", "user_id", "left_semi")
    people = prefixed(users, "user", "user_id", ["fname", "lname"])
    return join_hot(known, people, "user_id", "question_id").select("question_id", "user_id", "user_fname", "user_lname")


def question_followers(questions: DataFrame, follows: DataFrame, users: DataFrame) -> DataFrame:
    """One row per follow row naming a known question and a known user."""
    return _question_users(questions, follows, users)


def question_likers(questions: DataFrame, likes: DataFrame, users: DataFrame) -> DataFrame:
    """One row per like row naming a known question and a known user."""
    return _question_users(questions, likes, users)


def reply_author(replies: DataFrame, users: DataFrame) -> DataFrame:
    """Every reply with its author's names, NULL when the author is unknown."""
    people = prefixed(users, "user", "user_id", ["fname", "lname"])
    return replies.select("id", "user_id").join(people, "user_id", "left").select(
        "id", "user_id", "user_fname", "user_lname"
    )


def reply_question(replies: DataFrame, questions: DataFrame) -> DataFrame:
    """Every reply with its question's title, body and author, NULL when unknown."""
    target = prefixed(questions, "question", "question_id", ["title", "body", "author_id"])
    return replies.select("id", "question_id").join(target, "question_id", "left").select(
        "id", "question_id", "question_title", "question_body", "question_author_id"
    )


def reply_parent(replies: DataFrame) -> DataFrame:
    """Every reply with the reply it answers, in any question; NULLs for roots and missing parents."""
    parents = prefixed(replies, "parent", "parent_id", ["body", "question_id", "user_id"])
    return left_join_sparse(replies.select("id", "parent_id"), parents, "parent_id", "id").select(
        "id", "parent_id", "parent_body", "parent_question_id", "parent_user_id"
    )


def reply_children(replies: DataFrame) -> DataFrame:
    """Direct children of every reply within the same question.

    A child matches its parent on both the parent id and the question, so a
    reply whose parent lies in another question is nobody's child here, and a
    reply that is its own parent is its own child.
    """
    parents = replies.select(F.col("id").alias("parent_id"), "question_id")
    children = replies.select("parent_id", "question_id", "id", "body", "user_id").where(F.col("parent_id").isNotNull())
    return children.join(parents, ["parent_id", "question_id"], "left_semi")


# Expected-result SQL (DuckDB) for each relationship over whole tables.
USER_AUTHORED_QUESTIONS_SQL = (
    "SELECT q.author_id, q.id, q.title, q.body FROM questions q WHERE q.author_id IN (SELECT id FROM users)"
)
USER_AUTHORED_REPLIES_SQL = (
    "SELECT r.user_id, r.id, r.body, r.question_id, r.parent_id FROM replies r WHERE r.user_id IN (SELECT id FROM users)"
)
USER_FOLLOWED_QUESTIONS_SQL = (
    "SELECT f.user_id, f.question_id, q.title AS question_title, q.body AS question_body, "
    "q.author_id AS question_author_id FROM question_follows f JOIN questions q ON f.question_id = q.id "
    "WHERE f.user_id IN (SELECT id FROM users)"
)
USER_LIKED_QUESTIONS_SQL = USER_FOLLOWED_QUESTIONS_SQL.replace("question_follows", "question_likes")
QUESTION_AUTHOR_SQL = (
    "SELECT q.id, q.author_id, u.fname AS author_fname, u.lname AS author_lname "
    "FROM questions q LEFT JOIN users u ON q.author_id = u.id"
)
QUESTION_REPLIES_SQL = (
    "SELECT r.question_id, r.id, r.body, r.parent_id, r.user_id FROM replies r "
    "WHERE r.question_id IN (SELECT id FROM questions)"
)
QUESTION_FOLLOWERS_SQL = (
    "SELECT f.question_id, f.user_id, u.fname AS user_fname, u.lname AS user_lname "
    "FROM question_follows f JOIN users u ON f.user_id = u.id WHERE f.question_id IN (SELECT id FROM questions)"
)
QUESTION_LIKERS_SQL = QUESTION_FOLLOWERS_SQL.replace("question_follows", "question_likes")
REPLY_AUTHOR_SQL = (
    "SELECT r.id, r.user_id, u.fname AS user_fname, u.lname AS user_lname FROM replies r LEFT JOIN users u ON r.user_id = u.id"
)
REPLY_QUESTION_SQL = (
    "SELECT r.id, r.question_id, q.title AS question_title, q.body AS question_body, q.author_id AS question_author_id "
    "FROM replies r LEFT JOIN questions q ON r.question_id = q.id"
)
REPLY_PARENT_SQL = (
    "SELECT r.id, r.parent_id, p.body AS parent_body, p.question_id AS parent_question_id, p.user_id AS parent_user_id "
    "FROM replies r LEFT JOIN replies p ON r.parent_id = p.id"
)
REPLY_CHILDREN_SQL = (
    "SELECT c.parent_id, c.question_id, c.id, c.body, c.user_id FROM replies c "
    "WHERE EXISTS (SELECT 1 FROM replies p WHERE p.id = c.parent_id AND p.question_id = c.question_id)"
)

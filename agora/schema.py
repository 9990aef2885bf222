"""Declared schemas of the forum state tables and feed tables.

Tables are always read with these schemas, never with inference, so that a file
whose columns do not fit fails the read instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


_L, _S, _T = LongType(), StringType(), TimestampType()

USERS = _schema(("id", _L), ("fname", _S), ("lname", _S))
QUESTIONS = _schema(("id", _L), ("title", _S), ("body", _S), ("author_id", _L))
REPLIES = _schema(("id", _L), ("body", _S), ("question_id", _L), ("parent_id", _L), ("user_id", _L))
QUESTION_FOLLOWS = _schema(("question_id", _L), ("user_id", _L))
QUESTION_LIKES = _schema(("question_id", _L), ("user_id", _L))

USER_SAVES = _schema(("seq", _L), ("batch_id", _L), ("id", _L), ("fname", _S), ("lname", _S), ("saved_at", _T))
QUESTION_SAVES = _schema(
    ("seq", _L), ("batch_id", _L), ("id", _L), ("title", _S), ("body", _S), ("author_id", _L), ("saved_at", _T)
)
REPLY_SAVES = _schema(
    ("seq", _L), ("batch_id", _L), ("id", _L), ("body", _S), ("question_id", _L), ("parent_id", _L),
    ("user_id", _L), ("saved_at", _T),
)
QUESTION_IMPORTS = _schema(("seq", _L), ("batch_id", _L), ("title", _S), ("body", _S), ("fname", _S))
REPLY_IMPORTS = _schema(
    ("seq", _L), ("batch_id", _L), ("body", _S), ("question_body", _S), ("parent_id", _L), ("fname", _S)
)
LINK_APPENDS = _schema(("seq", _L), ("link", _S), ("question_id", _L), ("user_id", _L), ("saved_at", _T))

SAVE_BATCHES = _schema(("batch_id", _L), ("num_saves", _L))

SCHEMAS: dict[str, StructType] = {
    "user_save_batches": SAVE_BATCHES,
    "question_save_batches": SAVE_BATCHES,
    "reply_save_batches": SAVE_BATCHES,
    "users": USERS,
    "questions": QUESTIONS,
    "replies": REPLIES,
    "question_follows": QUESTION_FOLLOWS,
    "question_likes": QUESTION_LIKES,
    "user_saves": USER_SAVES,
    "question_saves": QUESTION_SAVES,
    "reply_saves": REPLY_SAVES,
    "question_imports": QUESTION_IMPORTS,
    "reply_imports": REPLY_IMPORTS,
    "link_appends": LINK_APPENDS,
}

STATE_TABLES = ("users", "questions", "replies", "question_follows", "question_likes")
ENTITY_TABLES = ("users", "questions", "replies")
LINK_TABLES = ("question_follows", "question_likes")

# The kind of action in the link feed that each link table holds.
LINK_KINDS: dict[str, str] = {"question_follows": "follow", "question_likes": "like"}

# Columns that the forum requires to be set, per state table.
REQUIRED: dict[str, tuple[str, ...]] = {
    "users": ("fname", "lname"),
    "questions": ("title", "body", "author_id"),
    "replies": ("body", "question_id", "user_id"),
    "question_follows": ("question_id", "user_id"),
    "question_likes": ("question_id", "user_id"),
}

# The state table that each save feed writes to.
SAVE_FEEDS: dict[str, str] = {"user_saves": "users", "question_saves": "questions", "reply_saves": "replies"}

# References between tables: (table, column, referenced table).  Every reference
# points at the id column of the referenced table.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("questions", "author_id", "users"),
    ("replies", "user_id", "users"),
    ("replies", "question_id", "questions"),
    ("replies", "parent_id", "replies"),
    ("question_follows", "question_id", "questions"),
    ("question_follows", "user_id", "users"),
    ("question_likes", "question_id", "questions"),
    ("question_likes", "user_id", "users"),
)


def data_columns(table: str) -> list[str]:
    """Columns of a state table other than its id."""
    return [f.name for f in SCHEMAS[table].fields if f.name != "id"]

"""Appending follow and like actions from the link feed.

The feed is delivered at least once: a row repeated with the same seq is one
action and counts once.  Nothing else is deduplicated: a pair already stored,
or repeated under a new seq, is a real repeat and is appended again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from agora.functions.feeds import distinct_seq
from agora.operators.names import links


def new_link_rows(link_appends: DataFrame) -> DataFrame:
    """(link, question_id, user_id) once per distinct seq of the feed."""
    return distinct_seq(link_appends).select("link", "question_id", "user_id")


def append_links(follows: DataFrame, likes: DataFrame, link_appends: DataFrame) -> DataFrame:
    """Both link tables after the append, as one multiset of (link, question_id, user_id)."""
    return links(follows, likes).unionByName(new_link_rows(link_appends))


# Expected-result SQL (DuckDB): both link tables after the append, each feed seq once.
APPEND_LINKS_SQL = """
SELECT 'follow' AS link, question_id, user_id FROM question_follows
UNION ALL SELECT 'like', question_id, user_id FROM question_likes
UNION ALL SELECT link, question_id, user_id FROM (SELECT DISTINCT ON (seq) * FROM link_appends)
"""

"""Each report over the sample tables against SQL stating its expected result, run in DuckDB."""

from __future__ import annotations

import pytest

from agora import entrypoints as E
from agora.operators import integrity, links, lookups, metrics, names, relations, retention, threads
from agora.plans import cleaning
from tests.helpers import assert_same_rows, duck

CASES = [
    (E.user_by_id, lookups.USER_BY_ID_SQL, False),
    (E.question_by_id, lookups.QUESTION_BY_ID_SQL, False),
    (E.reply_by_id, lookups.REPLY_BY_ID_SQL, False),
    (E.user_by_name, lookups.USER_BY_NAME_SQL, False),
    (E.questions_by_author, lookups.QUESTIONS_BY_AUTHOR_SQL, False),
    (E.replies_by_user, lookups.REPLIES_BY_USER_SQL, False),
    (E.replies_by_question, lookups.REPLIES_BY_QUESTION_SQL, False),
    (E.followers_for_question, links.FOLLOWERS_FOR_QUESTION_SQL, False),
    (E.followed_questions_for_user, links.FOLLOWED_QUESTIONS_FOR_USER_SQL, False),
    (E.likers_for_question, links.LIKERS_FOR_QUESTION_SQL, False),
    (E.liked_questions_for_user, links.LIKED_QUESTIONS_FOR_USER_SQL, False),
    (E.user_authored_questions, relations.USER_AUTHORED_QUESTIONS_SQL, False),
    (E.user_authored_replies, relations.USER_AUTHORED_REPLIES_SQL, False),
    (E.user_followed_questions, relations.USER_FOLLOWED_QUESTIONS_SQL, False),
    (E.user_liked_questions, relations.USER_LIKED_QUESTIONS_SQL, False),
    (E.question_author, relations.QUESTION_AUTHOR_SQL, False),
    (E.question_replies, relations.QUESTION_REPLIES_SQL, False),
    (E.question_followers, relations.QUESTION_FOLLOWERS_SQL, False),
    (E.question_likers, relations.QUESTION_LIKERS_SQL, False),
    (E.reply_author, relations.REPLY_AUTHOR_SQL, False),
    (E.reply_question, relations.REPLY_QUESTION_SQL, False),
    (E.reply_parent, relations.REPLY_PARENT_SQL, False),
    (E.reply_children, relations.REPLY_CHILDREN_SQL, False),
    (E.num_likes_for_question, metrics.NUM_LIKES_FOR_QUESTION_SQL, False),
    (E.question_num_likes, metrics.QUESTION_NUM_LIKES_SQL, False),
    (E.user_average_karma, metrics.USER_AVERAGE_KARMA_SQL, False),
    (E.most_followed_questions, metrics.MOST_FOLLOWED_QUESTIONS_SQL, True),
    (E.most_liked_questions, metrics.MOST_LIKED_QUESTIONS_SQL, True),
    (E.most_replied_questions, metrics.MOST_REPLIED_QUESTIONS_SQL, True),
    (E.question_summary, metrics.QUESTION_SUMMARY_SQL, False),
    (E.unanswered_questions, metrics.UNANSWERED_QUESTIONS_SQL, False),
    (E.question_follow_conversion, metrics.QUESTION_FOLLOW_CONVERSION_SQL, False),
    (E.user_activity_summary, metrics.USER_ACTIVITY_SUMMARY_SQL, False),
    (E.top_karma_users, metrics.TOP_KARMA_USERS_SQL, True),
    (E.check_not_null, integrity.CHECK_NOT_NULL_SQL, False),
    (E.check_primary_keys, integrity.CHECK_PRIMARY_KEYS_SQL, False),
    (E.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL, False),
    (E.ingest_forum_snapshot, integrity.INTEGRITY_REPORT_SQL, False),
    (E.users_sharing_names, names.USERS_SHARING_NAMES_SQL, False),
    (E.author_by_first_name, names.AUTHOR_BY_FIRST_NAME_SQL, False),
    (E.repeated_question_bodies, names.REPEATED_QUESTION_BODIES_SQL, False),
    (E.repeated_links, names.REPEATED_LINKS_SQL, False),
    (E.self_likes, names.SELF_LIKES_SQL, False),
    (E.cross_question_replies, threads.CROSS_QUESTION_REPLIES_SQL, False),
    (E.reply_child_counts, threads.REPLY_CHILD_COUNTS_SQL, False),
    (E.top_repliers_per_question, threads.TOP_REPLIERS_PER_QUESTION_SQL, False),
    (E.first_responders, threads.FIRST_RESPONDERS_SQL, True),
    (E.reply_thread_roots, threads.REPLY_THREAD_ROOTS_SQL, False),
    (E.reply_subtree_sizes, threads.REPLY_SUBTREE_SIZES_SQL, False),
    (E.user_retention, retention.USER_RETENTION_SQL, False),
    (E.merge_reposted_questions, cleaning.MERGE_REPOSTED_QUESTIONS_SQL, False),
    (E.enforce_foreign_keys, cleaning.ENFORCE_FOREIGN_KEYS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, scale, job, sql, ordered):
    root = f"{data_dir}/{scale}"
    expected = duck(root).execute(sql).fetchall()
    assert_same_rows(job(spark, root), expected, ordered=ordered)

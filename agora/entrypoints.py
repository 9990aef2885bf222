"""Named jobs over a dataset root: each takes (spark, root, parameters) and returns a DataFrame.

These are the functions a scheduler or notebook calls.  They read the tables
under ``root`` with their declared schemas and hand them to the operators;
parameters default to the values the reports use most often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora import schema as S
from agora.functions.lineage import work_folder
from agora.plans import cleaning, history, import_fixes, jobs, rechecks
from agora.plans import refresh as refreshing
from agora.plans.rejections import rejected_save_batches as _rejected
from agora.plans.rejections import save_batch_audit as _audit
from agora.streaming import links as stream_links
from agora.streaming import saves as stream_saves
from agora.operators import (
    answerers, community, graph, integrity, links, lookups, metrics, names, reading, recommend, relations, retention, search,
    sketches, threads,
)
from agora.sources import read_table


def _t(spark: SparkSession, root: str, *names_: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names_]


def _all(spark: SparkSession, root: str, names_) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names_}


# Scans -------------------------------------------------------------------

def scan_users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "users")


def scan_questions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "questions")


def scan_replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "replies")


def scan_question_follows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "question_follows")


def scan_question_likes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "question_likes")


# Lookups -----------------------------------------------------------------

def user_by_id(spark: SparkSession, root: str, k: int | None = 1) -> DataFrame:
    return lookups.user_by_id(*_t(spark, root, "users"), k)


def question_by_id(spark: SparkSession, root: str, k: int | None = 2) -> DataFrame:
    return lookups.question_by_id(*_t(spark, root, "questions"), k)


def reply_by_id(spark: SparkSession, root: str, k: int | None = 11) -> DataFrame:
    return lookups.reply_by_id(*_t(spark, root, "replies"), k)


def user_by_name(
    spark: SparkSession, root: str, fname: str | None = "Rílarolo", lname: str | None = "Cheivanuth"
) -> DataFrame:
    return lookups.user_by_name(*_t(spark, root, "users"), fname, lname)


def questions_by_author(spark: SparkSession, root: str, k: int | None = 1) -> DataFrame:
    return lookups.questions_by_author(*_t(spark, root, "questions"), k)


def replies_by_user(spark: SparkSession, root: str, k: int | None = 1) -> DataFrame:
    return lookups.replies_by_user(*_t(spark, root, "replies"), k)


def replies_by_question(spark: SparkSession, root: str, k: int | None = 2) -> DataFrame:
    return lookups.replies_by_question(*_t(spark, root, "replies"), k)


# Joins through links -----------------------------------------------------

def followers_for_question(spark: SparkSession, root: str, k: int | None = 1) -> DataFrame:
    return links.followers_for_question(*_t(spark, root, "question_follows", "users"), k)


def followed_questions_for_user(spark: SparkSession, root: str, k: int | None = 1) -> DataFrame:
    return links.followed_questions_for_user(*_t(spark, root, "question_follows", "questions"), k)


def likers_for_question(spark: SparkSession, root: str, k: int | None = 3) -> DataFrame:
    return links.likers_for_question(*_t(spark, root, "question_likes", "users"), k)


def liked_questions_for_user(spark: SparkSession, root: str, k: int | None = 1) -> DataFrame:
    return links.liked_questions_for_user(*_t(spark, root, "question_likes", "questions"), k)


# Relationship joins ------------------------------------------------------

def user_authored_questions(spark: SparkSession, root: str) -> DataFrame:
    return relations.user_authored_questions(*_t(spark, root, "users", "questions"))


def user_authored_replies(spark: SparkSession, root: str) -> DataFrame:
    return relations.user_authored_replies(*_t(spark, root, "users", "replies"))


def user_followed_questions(spark: SparkSession, root: str) -> DataFrame:
    return relations.user_followed_questions(*_t(spark, root, "users", "question_follows", "questions"))


def user_liked_questions(spark: SparkSession, root: str) -> DataFrame:
    return relations.user_liked_questions(*_t(spark, root, "users", "question_likes", "questions"))


def question_author(spark: SparkSession, root: str) -> DataFrame:
    return relations.question_author(*_t(spark, root, "questions", "users"))


def question_replies(spark: SparkSession, root: str) -> DataFrame:
    return relations.question_replies(*_t(spark, root, "questions", "replies"))


def question_followers(spark: SparkSession, root: str) -> DataFrame:
    return relations.question_followers(*_t(spark, root, "questions", "question_follows", "users"))


def question_likers(spark: SparkSession, root: str) -> DataFrame:
    return relations.question_likers(*_t(spark, root, "questions", "question_likes", "users"))


def reply_author(spark: SparkSession, root: str) -> DataFrame:
    return relations.reply_author(*_t(spark, root, "replies", "users"))


def reply_question(spark: SparkSession, root: str) -> DataFrame:
    return relations.reply_question(*_t(spark, root, "replies", "questions"))


def reply_parent(spark: SparkSession, root: str) -> DataFrame:
    return relations.reply_parent(*_t(spark, root, "replies"))


def reply_children(spark: SparkSession, root: str) -> DataFrame:
    return relations.reply_children(*_t(spark, root, "replies"))


# Counts and rankings -----------------------------------------------------

def num_likes_for_question(spark: SparkSession, root: str, k: int | None = 3) -> DataFrame:
    return metrics.num_likes_for_question(*_t(spark, root, "question_likes"), k)


def question_num_likes(spark: SparkSession, root: str) -> DataFrame:
    return metrics.question_num_likes(*_t(spark, root, "questions", "question_likes"))


def user_average_karma(spark: SparkSession, root: str) -> DataFrame:
    return metrics.user_average_karma(*_t(spark, root, "users", "questions", "question_likes"))


def most_followed_questions(spark: SparkSession, root: str, n: int | None = 10) -> DataFrame:
    return metrics.most_followed_questions(*_t(spark, root, "questions", "question_follows"), n)


def most_liked_questions(spark: SparkSession, root: str, n: int | None = 10) -> DataFrame:
    return metrics.most_liked_questions(*_t(spark, root, "questions", "question_likes"), n)


def most_replied_questions(spark: SparkSession, root: str, n: int | None = 10) -> DataFrame:
    return metrics.most_replied_questions(*_t(spark, root, "questions", "replies"), n)


def unanswered_questions(spark: SparkSession, root: str) -> DataFrame:
    return metrics.unanswered_questions(*_t(spark, root, "questions", "users", "replies"))


def question_follow_conversion(spark: SparkSession, root: str) -> DataFrame:
    return metrics.question_follow_conversion(*_t(spark, root, "questions", "question_follows", "question_likes"))


def question_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.question_summary(
        *_t(spark, root, "questions", "users", "question_likes", "question_follows", "replies")
    )


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.user_activity_summary(
        *_t(spark, root, "users", "questions", "replies", "question_follows", "question_likes")
    )


def top_karma_users(spark: SparkSession, root: str, n: int | None = 10) -> DataFrame:
    return metrics.top_karma_users(*_t(spark, root, "users", "questions", "question_likes"), n)


# Integrity ---------------------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_not_null(_all(spark, root, [*S.STATE_TABLES, *S.SAVE_FEEDS]))


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_primary_keys(_all(spark, root, S.ENTITY_TABLES))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_foreign_keys(_all(spark, root, S.STATE_TABLES))


# Names and repetition ----------------------------------------------------

def users_sharing_names(spark: SparkSession, root: str) -> DataFrame:
    return names.users_sharing_names(*_t(spark, root, "users"))


def author_by_first_name(spark: SparkSession, root: str) -> DataFrame:
    return names.author_by_first_name(*_t(spark, root, "users"))


def repeated_question_bodies(spark: SparkSession, root: str) -> DataFrame:
    return names.repeated_question_bodies(*_t(spark, root, "questions"))


def repeated_links(spark: SparkSession, root: str) -> DataFrame:
    return names.repeated_links(*_t(spark, root, "question_follows", "question_likes"))


def self_likes(spark: SparkSession, root: str) -> DataFrame:
    return names.self_likes(*_t(spark, root, "questions", "question_likes"))


# Threads -----------------------------------------------------------------

def cross_question_replies(spark: SparkSession, root: str) -> DataFrame:
    return threads.cross_question_replies(*_t(spark, root, "replies"))


def reply_child_counts(spark: SparkSession, root: str) -> DataFrame:
    return threads.reply_child_counts(*_t(spark, root, "replies"))


def top_repliers_per_question(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return threads.top_repliers_per_question(*_t(spark, root, "replies", "users"), k)


def first_responders(spark: SparkSession, root: str, n: int | None = 10) -> DataFrame:
    return threads.first_responders(*_t(spark, root, "replies", "users"), n)


def reply_thread_roots(spark: SparkSession, root: str) -> DataFrame:
    return threads.reply_thread_roots(*_t(spark, root, "replies"))


def reply_subtree_sizes(spark: SparkSession, root: str) -> DataFrame:
    return threads.reply_subtree_sizes(*_t(spark, root, "replies"))


def thread_reading_order(spark: SparkSession, root: str) -> DataFrame:
    return reading.thread_reading_order(*_t(spark, root, "replies"))


def replies_below(spark: SparkSession, root: str, k: int = 6, store: str | None = None) -> DataFrame:
    """Everything that hangs below one reply.  ``store`` keeps the labels that later calls look up."""
    return reading.replies_below(jobs.stored_discussions(spark, root, store or work_folder(spark, "discussions")), k)


def question_pages(spark: SparkSession, root: str) -> DataFrame:
    return reading.question_pages(*_t(spark, root, "questions", "users", "replies", "question_follows", "question_likes"))


# Write jobs --------------------------------------------------------------
# Each run commits to the folder ``store`` and returns the committed table.  A
# later run with the same folder applies only what is new.  Without one, a
# fresh folder under the session's checkpoint folder is used.



def apply_user_saves(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return jobs.run_saves(spark, root, store or work_folder(spark, "apply_user_saves"), "user_saves")


def apply_question_saves(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return jobs.run_saves(spark, root, store or work_folder(spark, "apply_question_saves"), "question_saves")


def apply_reply_saves(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return jobs.run_saves(spark, root, store or work_folder(spark, "apply_reply_saves"), "reply_saves")


def insert_users(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return jobs.run_saves(spark, root, store or work_folder(spark, "insert_users"), "user_saves", updates=False)


def insert_questions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return jobs.run_saves(spark, root, store or work_folder(spark, "insert_questions"), "question_saves", updates=False)


def insert_replies(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return jobs.run_saves(spark, root, store or work_folder(spark, "insert_replies"), "reply_saves", updates=False)


def update_users(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return jobs.run_saves(spark, root, store or work_folder(spark, "update_users"), "user_saves", inserts=False)


def update_questions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return jobs.run_saves(spark, root, store or work_folder(spark, "update_questions"), "question_saves", inserts=False)


def update_replies(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return jobs.run_saves(spark, root, store or work_folder(spark, "update_replies"), "reply_saves", inserts=False)


def import_questions_by_name(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return jobs.run_import(spark, root, store or work_folder(spark, "import_questions_by_name"), "question_imports")


def import_replies_by_name(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return jobs.run_import(spark, root, store or work_folder(spark, "import_replies_by_name"), "reply_imports")


def append_links(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return jobs.run_link_append(spark, root, store or work_folder(spark, "append_links"))


def rejected_save_batches(spark: SparkSession, root: str) -> DataFrame:
    return _rejected(spark, root)


def suggest_import_fixes(spark: SparkSession, root: str) -> DataFrame:
    return import_fixes.suggest_import_fixes(*_t(spark, root, "users", "questions", "question_imports", "reply_imports"))


def save_batch_audit(spark: SparkSession, root: str) -> DataFrame:
    return _audit(spark, root)


def ingest_forum_snapshot(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return jobs.ingest_snapshot(spark, root, store or work_folder(spark, "ingest_forum_snapshot"))


def refresh_forum(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return refreshing.refresh_forum(spark, root, store or work_folder(spark, "refresh_forum"))


def refresh_changes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return refreshing.refresh_changes(spark, root, store or work_folder(spark, "refresh_changes"))


def refreshed_forum_report(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Refresh the forum and report its integrity, checking only what changed since the last report in ``store``."""
    return rechecks.refresh_report(spark, root, store or work_folder(spark, "refreshed_forum_report"))


def merge_reposted_questions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return cleaning.merge_reposted_questions(spark, root, store or work_folder(spark, "merge_reposted_questions"))


def enforce_foreign_keys(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return cleaning.enforce_foreign_keys(spark, root, store or work_folder(spark, "enforce_foreign_keys"))


# What the feeds did ------------------------------------------------------

def question_history(spark: SparkSession, root: str) -> DataFrame:
    return history.question_history(*_t(spark, root, "questions", "question_saves"))


def follower_digest(spark: SparkSession, root: str) -> DataFrame:
    return history.follower_digest(*_t(spark, root, "users", "questions", "replies", "question_follows", "reply_saves"))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    return retention.user_retention(*_t(spark, root, "question_saves", "reply_saves", "link_appends"))


def community_core(spark: SparkSession, root: str) -> DataFrame:
    return community.community_core(*_t(spark, root, "users", "questions", "replies"))


def forum_search_index(spark: SparkSession, root: str) -> DataFrame:
    return search.forum_search_index(*_t(spark, root, "questions", "replies"))


# Approximate answers, graph rank and suggestions --------------------------

def approx_distinct_likers_per_question(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_likers_per_question(*_t(spark, root, "question_likes"))


def approx_most_liked_questions(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_most_liked_questions(*_t(spark, root, "question_likes"))


def approx_like_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_like_count_quantiles(*_t(spark, root, "questions", "question_likes"))


def approx_distinct_active_users(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_active_users(
        *_t(spark, root, "questions", "replies", "question_follows", "question_likes")
    )


def user_influence_rank(spark: SparkSession, root: str) -> DataFrame:
    return graph.user_influence_rank(*_t(spark, root, "users", "questions", "question_likes"))


def recommend_questions_to_follow(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return recommend.recommend_questions_to_follow(
        *_t(spark, root, "users", "questions", "question_follows", "question_likes"), k
    )


def suggest_answerers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return answerers.suggest_answerers(*_t(spark, root, "users", "questions", "replies", "question_likes"), k)


# Streams -----------------------------------------------------------------
# Each runs over all input available now and returns the state it committed to
# ``store``, where a later run goes on.

def stream_apply_user_saves(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return stream_saves.stream_apply_saves(spark, root, store or work_folder(spark, "stream_apply_user_saves"), "user_saves")


def stream_apply_question_saves(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return stream_saves.stream_apply_saves(
        spark, root, store or work_folder(spark, "stream_apply_question_saves"), "question_saves"
    )


def stream_apply_reply_saves(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return stream_saves.stream_apply_saves(spark, root, store or work_folder(spark, "stream_apply_reply_saves"), "reply_saves")


def stream_append_links(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return stream_links.stream_append_links(spark, root, store or work_folder(spark, "stream_append_links"))


def stream_question_num_likes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return stream_links.stream_question_num_likes(spark, root, store or work_folder(spark, "stream_question_num_likes"))


def stream_most_liked_questions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return stream_links.stream_most_liked_questions(spark, root, store or work_folder(spark, "stream_most_liked_questions"))


def stream_trending_questions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return stream_links.stream_trending_questions(spark, root, store or work_folder(spark, "stream_trending_questions"))

"""Physical plans: filters reach the Parquet scan, columns are pruned, no Python UDF or
Cartesian product sits in the relational reports, and small rankings use a top-k sort."""

from __future__ import annotations

import pytest

from agora import entrypoints as E


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize("job,column", [
    (E.user_by_id, "id"), (E.question_by_id, "id"), (E.reply_by_id, "id"), (E.questions_by_author, "author_id"),
    (E.replies_by_user, "user_id"), (E.replies_by_question, "question_id"),
    (E.followers_for_question, "question_id"), (E.likers_for_question, "question_id"),
    (E.num_likes_for_question, "question_id"),
])
def test_key_filter_is_pushed_into_the_scan(spark, root, job, column):
    plan = _plan(job(spark, root))
    assert f"EqualTo({column}," in plan


def test_counts_read_only_the_key_column(spark, root):
    plan = _plan(E.question_num_likes(spark, root))
    assert "ReadSchema: struct<question_id:bigint>" in plan
    assert "partial_count" in plan


@pytest.mark.parametrize("job", [E.most_liked_questions, E.most_followed_questions, E.most_replied_questions,
                                 E.top_karma_users])
def test_small_rankings_use_top_k(spark, root, job):
    assert "TakeOrderedAndProject" in _plan(job(spark, root))


def test_rankings_rank_narrow_rows(spark, root):
    plan = _plan(E.most_liked_questions(spark, root))
    top_k = plan[plan.index("TakeOrderedAndProject"):]
    assert "body" not in top_k.split("\n")[0]


@pytest.mark.parametrize("name", [
    "question_author", "question_likers", "reply_parent", "reply_children", "question_summary",
    "user_activity_summary", "self_likes", "repeated_links", "check_foreign_keys", "cross_question_replies",
])
def test_no_python_or_cartesian_product(spark, root, name):
    plan = _plan(getattr(E, name)(spark, root))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan

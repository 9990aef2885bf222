"""Questions with very many links are dealt to several tasks, also without adaptive execution."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from agora import entrypoints as E
from agora.functions.joins import join_hot, left_join_sparse
from agora.operators.integrity import orphans
from agora.sources import read_table


@pytest.fixture()
def plain_joins(spark):
    """No adaptive execution and no small side that goes to all tasks."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def largest_share(df, key: str) -> float:
    """The largest share of the most frequent key's rows that one task holds."""
    per_task = df.groupBy(key, F.spark_partition_id().alias("task")).agg(F.count("*").alias("n")).collect()
    total = Counter()
    for r in per_task:
        total[r[key]] += r["n"]
    hot = max(total, key=total.get)
    return max(r["n"] for r in per_task if r[key] == hot) / total[hot]


def counted(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("job", [E.user_followed_questions, E.user_liked_questions, E.question_followers, E.question_likers, E.check_foreign_keys])
def test_results_do_not_depend_on_the_way_of_joining(spark, data_dir, job, request):
    want = counted(job(spark, f"{data_dir}/odd"))
    request.getfixturevalue("plain_joins")
    assert counted(job(spark, f"{data_dir}/odd")) == want


@pytest.mark.parametrize("job", [E.user_followed_questions, E.user_liked_questions])
def test_no_task_holds_a_whole_question(spark, data_dir, plain_joins, job):
    assert largest_share(job(spark, f"{data_dir}/odd"), "question_id") < 0.4


def test_no_task_checks_a_whole_missing_question(spark, data_dir, plain_joins):
    root = f"{data_dir}/odd"
    tables = {"question_likes": read_table(spark, root, "question_likes"), "questions": read_table(spark, root, "questions").where("id < 0")}
    found = orphans(tables, "question_likes", "question_id", "questions")
    assert found.count() == tables["question_likes"].where("question_id is not null").count()
    assert largest_share(found, "value") < 0.4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_any_join_type(spark, plain_joins, how):
    # Made-up rows: one key holds most of them, many have none, and some keys match nothing.
    left = spark.createDataFrame([(1 if i % 3 else None if i % 2 else i, i) for i in range(900)], "k long, v long")
    right = spark.createDataFrame([(i, f"r{i}") for i in range(0, 400, 2)] + [(1, "one"), (None, "none")], "k long, w string")
    assert counted(join_hot(left, right, "k", "v", how)) == counted(left.join(right, "k", how))
    if how == "inner":
        assert largest_share(join_hot(left, right, "k", "v", how), "k") < 0.4


def test_no_task_holds_all_rows_without_a_key(spark, plain_joins):
    # Made-up rows: two of three have no key.
    left = spark.createDataFrame([(None if i % 3 else i, i) for i in range(900)], "k long, v long")
    right = spark.createDataFrame([(i, f"r{i}") for i in range(0, 400, 2)] + [(None, "none")], "k long, w string")
    found = left_join_sparse(left, right, "k", "v")
    assert counted(found) == counted(left.join(right, "k", "left"))
    assert largest_share(found, "k") < 0.4

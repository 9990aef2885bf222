"""Hand-computed results on a tiny forum: a seed plus edge rows (duplicates, orphans,
self-parents, cross-question parents, shared names).  All rows are made up for the test."""

from __future__ import annotations

import pytest

from agora import schema as S
from agora.operators import integrity, links, lookups, metrics, relations, threads
from agora.sources import SchemaMismatch, read_table

SEED = {
    "users": [(10, "Ida", "Berg"), (20, "Tomas", "Lund"), (30, "Mei", "Chan")],
    "questions": [(100, "qa", "ba", 20), (101, "qb", "bb", 30), (102, "qc", "bc", 30)],
    "replies": [(500, "ra", 101, None, 10), (501, "rb", 101, 500, 30), (502, "rc", 101, 501, 10), (503, "rd", 100, None, 30)],
    "question_follows": [(101, 10), (101, 20), (101, 30), (102, 10)],
    "question_likes": [(102, 10), (102, 20), (101, 20), (100, 30), (102, 30)],
}
# Nothing has the id 999.
EDGE = {
    "users": [(40, "Ida", "Berg"), (50, "ida", "Berg")],
    "questions": [(103, "qd", "bd", 999)],
    "replies": [(504, "re", 100, 500, 20), (505, "rf", 101, 505, 10), (506, "rg", 101, 999, 999), (507, "rh", 999, None, 10), (508, "ri", 999, 507, 20)],
    "question_follows": [(102, 10), (102, 999)],
    "question_likes": [(102, 10), (102, 999), (999, 10), (100, 20)],
}


def _forum(spark, with_edges: bool):
    return {
        t: spark.createDataFrame(SEED[t] + (EDGE[t] if with_edges else []), S.SCHEMAS[t]) for t in SEED
    }


@pytest.fixture(scope="module")
def seed(spark):
    return _forum(spark, False)


@pytest.fixture(scope="module")
def edge(spark):
    return _forum(spark, True)


def _col(df, *cols):
    return sorted(tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]] for r in df.collect())


def test_seed_lookups_and_joins(seed):
    assert _col(lookups.user_by_id(seed["users"], 999), "id") == []
    assert _col(lookups.user_by_name(seed["users"], "Tomas", "Lund"), "id") == [20]
    assert _col(lookups.questions_by_author(seed["questions"], 30), "id") == [101, 102]
    assert _col(lookups.replies_by_user(seed["replies"], 10), "id") == [500, 502]
    assert _col(lookups.replies_by_question(seed["replies"], 101), "id") == [500, 501, 502]
    assert _col(links.followers_for_question(seed["question_follows"], seed["users"], 101), "id") == [10, 20, 30]
    assert _col(links.followed_questions_for_user(seed["question_follows"], seed["questions"], 10), "id") == [101, 102]
    assert _col(links.likers_for_question(seed["question_likes"], seed["users"], 102), "id") == [10, 20, 30]
    assert _col(links.liked_questions_for_user(seed["question_likes"], seed["questions"], 20), "id") == [101, 102]
    assert _col(relations.reply_parent(seed["replies"]), "id", "parent_body") == [(500, None), (501, "ra"), (502, "rb"), (503, None)]
    assert _col(relations.reply_children(seed["replies"]), "parent_id", "id") == [(500, 501), (501, 502)]


def test_seed_counts_and_rankings(seed):
    q, lk, fo, u = seed["questions"], seed["question_likes"], seed["question_follows"], seed["users"]
    assert _col(metrics.num_likes_for_question(lk, 103), "num_likes") == [0]
    assert _col(metrics.question_num_likes(q, lk), "id", "num_likes") == [(100, 1), (101, 1), (102, 3)]
    karma = {r["user_id"]: r["average_karma"] for r in metrics.user_average_karma(u, q, lk).collect()}
    assert karma == {10: None, 20: 1.0, 30: 2.0}
    assert [(r["id"], r["num_follows"]) for r in metrics.most_followed_questions(q, fo, 3).collect()] == [(101, 3), (102, 1), (100, 0)]
    assert [(r["id"], r["num_likes"]) for r in metrics.most_liked_questions(q, lk, 3).collect()] == [(102, 3), (100, 1), (101, 1)]


def test_edge_rows(edge):
    u, q, r, fo, lk = (edge[t] for t in ("users", "questions", "replies", "question_follows", "question_likes"))
    assert _col(lookups.reply_by_id(r, None), "id") == []
    assert _col(lookups.user_by_name(u, "Ida", "Berg"), "id") == [10]
    assert _col(lookups.user_by_name(u, "ida", "Berg"), "id") == [50]
    assert _col(links.likers_for_question(lk, u, 102), "id") == [10, 10, 20, 30]
    assert _col(links.liked_questions_for_user(lk, q, 10), "id") == [102, 102]
    assert _col(metrics.num_likes_for_question(lk, 102), "num_likes") == [5]
    assert _col(metrics.num_likes_for_question(lk, 999), "num_likes") == [1]
    karma = {x["user_id"]: x["average_karma"] for x in metrics.user_average_karma(u, q, lk).collect()}
    assert karma == {10: None, 20: 2.0, 30: 3.0, 40: None, 50: None}
    assert _col(relations.question_author(q, u), "id", "author_fname") == [(100, "Tomas"), (101, "Mei"), (102, "Mei"), (103, None)]
    assert _col(relations.reply_parent(r), "id", "parent_body") == [
        (500, None), (501, "ra"), (502, "rb"), (503, None), (504, "ra"), (505, "rf"), (506, None), (507, None), (508, "rh")
    ]
    assert _col(relations.reply_children(r), "parent_id", "id") == [(500, 501), (501, 502), (505, 505), (507, 508)]
    # Questions 101 and 102 have three follows each.
    assert [(x["id"], x["num_follows"]) for x in metrics.most_followed_questions(q, fo, 1).collect()] == [(101, 3)]
    assert metrics.most_liked_questions(q, lk, 0).count() == 0
    expected = [(102, 5), (100, 2), (101, 1), (103, 0)]
    for n in (9, 200_000, -1):
        assert [(x["id"], x["num_likes"]) for x in metrics.most_liked_questions(q, lk, n).collect()] == expected


def test_edge_threads(edge):
    r = edge["replies"]
    roots = {x["id"]: (x["root_id"], x["depth"], x["detached"]) for x in threads.reply_thread_roots(r).collect()}
    assert roots == {
        500: (500, 0, False), 501: (500, 1, False), 502: (500, 2, False), 503: (503, 0, False), 504: (500, 1, False),
        505: (None, None, None), 506: (506, 0, True), 507: (507, 0, False), 508: (507, 1, False),
    }
    sizes = dict(_col(threads.reply_subtree_sizes(r), "id", "descendants"))
    assert sizes == {500: 3, 501: 1, 502: 0, 503: 0, 504: 0, 505: 0, 506: 0, 507: 1, 508: 0}
    assert _col(threads.cross_question_replies(r), "id", "parent_question_id") == [(504, 101)]
    assert dict(_col(threads.reply_child_counts(r), "id", "num_children")) == {
        500: 1, 501: 1, 502: 0, 503: 0, 504: 0, 505: 1, 506: 0, 507: 1, 508: 0
    }


def test_edge_first_responders(spark, edge):
    r, u = edge["replies"], edge["users"]
    got = [tuple(x) for x in threads.first_responders(r, u, 10).collect()]
    # User 10: direct answers 500 and 507, reply 502 at depth 2, reply 505 on a cycle (no depth).
    # User 999 is unknown and wrote only the detached reply 506, which has a parent id.
    assert [g[:6] for g in got] == [
        (1, 10, "Ida", "Berg", 2, 4), (2, 30, "Mei", "Chan", 1, 2), (3, 20, "Tomas", "Lund", 0, 2), (4, 999, None, None, 0, 1)
    ]
    assert [g[6] for g in got] == pytest.approx([2 / 3, 0.5, 1.0, 0.0])
    assert [x["user_id"] for x in threads.first_responders(r, u, 1).collect()] == [10]
    # Made-up extra replies: one without a user is left out; a cycle-only user has a NULL average depth.
    extra = spark.createDataFrame([(600, "rx", 101, None, None), (601, "ry", 101, 601, 40)], S.REPLIES)
    more = {x["user_id"]: (x["direct_answers"], x["num_replies"], x["average_depth"])
            for x in threads.first_responders(r.unionByName(extra), u, -1).collect()}
    assert None not in more and more[40] == (0, 1, None)


def test_cycle_of_three_and_its_tail(spark):
    # Made-up replies: 1 -> 2 -> 3 -> 1 is a cycle; 4 and 5 hang into it; 6 is a separate root.
    rows = [(1, "a", 1, 2, 1), (2, "b", 1, 3, 1), (3, "c", 1, 1, 1), (4, "d", 1, 1, 1), (5, "e", 1, 4, 1),
            (6, "f", 1, None, 1)]
    r = spark.createDataFrame(rows, S.REPLIES)
    sizes = dict(_col(threads.reply_subtree_sizes(r), "id", "descendants"))
    assert sizes == {1: 4, 2: 4, 3: 4, 4: 1, 5: 0, 6: 0}
    roots = {x["id"]: x["root_id"] for x in threads.reply_thread_roots(r).collect()}
    assert roots == {1: None, 2: None, 3: None, 4: None, 5: None, 6: 6}


def test_planted_violations_are_found(spark, edge):
    tables = dict(edge)
    tables["users"] = edge["users"].unionByName(spark.createDataFrame([(20, None, "X"), (None, "Y", "Z")], S.USERS))
    for feed in S.SAVE_FEEDS:
        tables[feed] = spark.createDataFrame([], S.SCHEMAS[feed])
    nn = {(x["table_name"], x["column_name"]): x["violations"] for x in integrity.check_not_null(tables).collect()}
    assert len(nn) == 20 and nn[("users", "fname")] == 1 and nn[("questions", "title")] == 0
    pk = [(x["table_name"], x["id"], x["row_count"]) for x in integrity.check_primary_keys(tables).collect()]
    assert ("users", 20, 2) in pk and any(t == "users" and i is None for t, i, _ in pk)
    fk = integrity.check_foreign_keys(tables)
    got = _col(fk.where("table_name = 'question_likes'"), "column_name", "value")
    assert got == [("question_id", 999), ("user_id", 999)]
    report = {(x["table_name"], x["check_name"], x["column_name"]): x["violations"]
              for x in integrity.integrity_report(tables).collect()}
    assert len(report) == 23 and report[("replies", "foreign_key", "parent_id")] == 1


def test_read_fails_on_columns_that_do_not_fit(spark, scratch):
    spark.createDataFrame([("1", "a", "b")], "id string, fname string, lname string").write.parquet(
        f"{scratch}/users.parquet"
    )
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "users")

"""Suggested fixes of import values against a search of all pairs."""

from __future__ import annotations

import random

import pytest

from agora import entrypoints as E
from agora import schema as S
from agora.plans.import_fixes import SUGGEST_IMPORT_FIXES_SQL, closest_questions, suggest_import_fixes
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggestions_equal_all_pairs_in_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    want = duck(root).execute(SUGGEST_IMPORT_FIXES_SQL).fetchall()
    assert any(r[4] for r in want) and any(r[2] == "fname" for r in want)
    assert_same_rows(E.suggest_import_fixes(spark, root), want)


def test_closest_questions_equal_all_pairs(spark):
    # Made-up texts from few words, so that many pairs are close to one half, and some are equal.
    draw = random.Random(8)
    text = lambda: " ".join(draw.choices("a b c d e f g h i j".split(), k=draw.randint(0, 9)))
    questions = [(i, "", text(), 1) for i in range(1, 400)]
    bodies = sorted({text() + draw.choice(["", " new", "\tother\n"]) for _ in range(150)} - {q[2] for q in questions})
    want = {}
    for body in bodies:
        own, best = set(body.split()), (0.5, 0)
        for i, _, other, _ in questions:
            held = set(other.split())
            if own and (len(own & held) / len(own | held), -i) > best or own and best == (0.5, 0) and 2 * len(own & held) == len(own | held):
                best = len(own & held) / len(own | held), -i
        want[body] = (-best[1], best[0]) if best[1] else (None, None)
    found = closest_questions(spark.createDataFrame([(b,) for b in bodies], "question_body string"), spark.createDataFrame(questions, S.QUESTIONS))
    assert {r["question_body"]: (r["suggested_id"], r["similarity"]) for r in found.collect()} == want
    assert "CartesianProduct" not in (plan := found._jdf.queryExecution().toString()) and "NestedLoop" not in plan


def test_names_match_without_case_form_and_outer_blanks(spark):
    # Made-up names; the second accent is a character of its own.
    users = spark.createDataFrame([(3, "Zoé", "a"), (2, "Zoe\u0301 ", "b"), (4, "ADA", "c"), (5, "Bo\t", "d")], S.USERS)
    names = ["Zoé", "zoé", "ZOE\u0301", "ada  ", "bo", "Eve"]
    imports = spark.createDataFrame([(i, 1, "t", "b", n) for i, n in enumerate(names)], S.QUESTION_IMPORTS)
    found = suggest_import_fixes(users, spark.createDataFrame([], S.QUESTIONS), imports, spark.createDataFrame([], S.REPLY_IMPORTS))
    assert sorted(map(tuple, found.collect())) == [("question_imports", i, "fname", u, None) for i, u in ((1, 2), (2, 2), (3, 4), (4, None), (5, None))]


def test_nothing_to_suggest(spark):
    # A made-up import whose names all exist, and empty tables.
    users, questions = spark.createDataFrame([(1, "Ada", "Ng")], S.USERS), spark.createDataFrame([(1, "t", "b", 1)], S.QUESTIONS)
    imports = spark.createDataFrame([(1, 1, "t", "b", "Ada")], S.QUESTION_IMPORTS), spark.createDataFrame([(1, 1, "x", "b", None, "Ada")], S.REPLY_IMPORTS)
    assert suggest_import_fixes(users, questions, *imports).count() == 0
    assert suggest_import_fixes(users.limit(0), questions.limit(0), *[i.limit(0) for i in imports]).count() == 0
    # Without users and questions, every value gets a row without a suggestion.
    assert [tuple(r)[3:] for r in suggest_import_fixes(users.limit(0), questions.limit(0), *imports).collect()] == [(None, None)] * 3

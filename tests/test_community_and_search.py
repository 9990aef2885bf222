"""Core numbers against removing users one by one, and the search index against a plain count in Python."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import pytest
import regex

from agora import entrypoints as E
from agora.operators import community
from agora.sources import read_table
from tests.helpers import assert_same_rows


def cores(near: dict[int, set[int]]) -> dict[int, int]:
    """Core numbers by removing the user with the fewest partners left, again and again."""
    left, out, k = {u: set(p) for u, p in near.items()}, {}, 0
    while left:
        user = min(left, key=lambda u: len(left[u]))
        k = max(k, len(left[user]))
        out[user] = k
        for other in left.pop(user):
            left[other].discard(user)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_core_of_the_forum(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    users, questions, replies = (read_table(spark, root, t).collect() for t in ("users", "questions", "replies"))
    near = {u["id"]: set() for u in users}
    writer, author = {r["id"]: r["user_id"] for r in replies}, {q["id"]: q["author_id"] for q in questions}
    for r in replies:
        a, b = r["user_id"], author.get(r["question_id"]) if r["parent_id"] is None else writer.get(r["parent_id"])
        if a != b and a in near and b in near:
            near[a].add(b)
            near[b].add(a)
    core = cores(near)
    assert max(core.values()) > 1
    assert_same_rows(E.community_core(spark, root), [(u["id"], len(near[u["id"]]), core[u["id"]]) for u in users])


@pytest.mark.parametrize("part", [2, 100_000])
def test_core_of_small_networks(spark, monkeypatch, part):
    monkeypatch.setattr(community, "PART_PAIRS", part)
    # Four users who all talk to each other, a chain that hangs on them, and a hub with its own circle of five.
    pairs = [(a, b) for a in range(4) for b in range(a)] + [(k, k + 1) for k in range(3, 9)]
    pairs += [(20, 21 + k) for k in range(5)] + [(21 + k, 21 + (k + 1) % 5) for k in range(5)]
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    both = spark.createDataFrame([(a, b) for a in near for b in near[a]], "user_id long, partner_id long")
    expected = cores(near)
    assert {expected[k] for k in range(4)} == {3} and expected[20] == 3 and expected[9] == 1
    assert_same_rows(community.core_numbers(both), [(u, len(near[u]), k) for u, k in expected.items()])


def plain_index(questions, replies):
    words = {q["id"]: Counter() for q in questions}
    texts = [(q["id"], t) for q in questions for t in (q["title"], q["body"])] + [(r["question_id"], r["body"]) for r in replies]
    for question, text in texts:
        if question in words and text is not None:
            words[question].update(regex.findall(r"[\p{L}\p{M}\p{N}]+", unicodedata.normalize("NFC", text.lower())))
    n, total = Counter(w for c in words.values() for w in c), sum(c.total() for c in words.values())
    for question, counts in words.items():
        for word, f in counts.items():
            length = counts.total() * len(questions) / total
            weight = math.log(1 + (len(questions) - n[word] + 0.5) / (n[word] + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length))
            yield word, question, f, weight


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_index_of_the_forum(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    expected = list(plain_index(read_table(spark, root, "questions").collect(), read_table(spark, root, "replies").collect()))
    assert_same_rows(E.forum_search_index(spark, root), expected)

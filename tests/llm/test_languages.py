"""Language identification on made-up languages."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from agora.llm import language_filters
from agora.llm.language_filters import GRAM, Letters

# Syllables of three made-up languages; the second shares some with the first.
SYLLABLES = {"xa": "ba ke li mo nu ra se ti", "xb": "ba ke öl ün äst vor sch ein", "xc": "што ка ми ло не ру"}


def text_of(draw: random.Random, lang: str, n_words: int) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(draw.choice(parts) for _ in range(draw.randint(2, 4))) for _ in range(n_words))


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(5)
    rows = [(i, text_of(draw, lang, draw.randint(5, 120)), lang, "x") for i, lang in enumerate(draw.choices(list(SYLLABLES), [6, 3, 1], k=600))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string").repartition(4).cache()


def test_held_out_documents_get_their_language(documents):
    got = language_filters.document_languages(documents).join(documents.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert 80 < len(got) < 160
    assert np.mean([r["lang"] == r["lang_pred"] for r in got]) >= 0.98
    assert all(0 <= r["score"] <= 1 for r in got)


def test_shares_equal_exact_sets_up_to_false_hits(documents):
    learned = language_filters.learn_languages(documents)
    assert learned.languages == ["xa", "xb", "xc"]
    grams = {lang: set() for lang in learned.languages}
    for r in documents.collect():
        for found, _ in Letters.of(pa.array([r["text"]])).grams():
            grams[r["lang"]] |= set(found.tolist())
    tested = [r["text"] for r in documents.limit(50).collect()]
    shares, _ = learned.shares(pa.array(tested))
    for text, share in zip(tested, shares, strict=True):
        own = np.concatenate([g for g, _ in Letters.of(pa.array([text])).grams()]).tolist()
        # The corpus is small, so no n-gram is too rare for a language.
        exact = [np.mean([g in grams[lang] for g in own]) for lang in learned.languages]
        assert np.allclose(share, exact, atol=0.02)


def test_grams_stay_within_texts_and_do_not_depend_on_stretches(monkeypatch):
    texts = pa.array(["Ab, cd!", "", "123 ++", "é" * 40, "x"])
    whole = [(g.tolist(), at.tolist()) for g, at in Letters.of(texts).grams()]
    monkeypatch.setattr(language_filters, "STEP", 7)
    pieces = [(g.tolist(), at.tolist()) for g, at in Letters.of(texts).grams()]
    assert [x for g, _ in pieces for x in g] == whole[0][0] and [x for _, at in pieces for x in at] == whole[0][1]
    assert Letters.of(texts).known.tolist() == [True, False, False, True, True]
    assert len(whole[0][0]) == sum(max(0, len(t) + 2 - GRAM + 1) for t in (b"ab cd", b"x" * 80, b"x"))


def test_odd_documents(spark, documents):
    odd = [(None, "ba ke li mo", "xa", ""), (7, None, "xa", ""), (7, "", None, ""), (8, "12 + 3 = 15 ☃", "xc", ""), (9, "QQQQ", None, ""), (9, "QQQQ", None, ""), (10, "што" * 400_000, None, "")]
    table = documents.unionByName(spark.createDataFrame(odd, documents.schema))
    got = language_filters.identified(spark.createDataFrame(odd, documents.schema), language_filters.learn_languages(table), F.lit(True)).collect()
    found = sorted((r["doc_id"] or 0, r["lang_pred"], r["score"] > 0) for r in got)
    assert found == [(0, "xa", True), (7, "und", False), (7, "und", False), (8, "und", False), (9, "xa", False), (9, "xa", False), (10, "xc", True)]


def test_nothing_to_learn_from(spark, documents):
    assert language_filters.document_languages(documents.limit(0)).count() == 0
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    assert {r["lang_pred"] for r in language_filters.document_languages(unlabelled).collect()} == {"und"}


def test_more_languages_than_bits_in_a_word(spark):
    draw = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = []
    for i in range(70):
        words = ["".join(draw.choices(letters, k=7)) for _ in range(30)]
        rows += [(100 * i + k, " ".join(draw.choices(words, k=40)), f"l{i:02d}") for k in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_filters.identified(docs, language_filters.learn_languages(docs), F.lit(False)).collect()
    assert all(r["lang_pred"] == f"l{r['doc_id'] // 100:02d}" for r in got)

"""Small documents made up for the tests, with copies, edits and odd rows."""

from __future__ import annotations

import os
import random

import pytest

VOCABULARY = [a + b for a in "ba ke li mo nu ra se ti vo zu pri sta".split() for b in "rat lin mos dek fur gal hen jip kol".split()]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, kept int, node string, digest string, n long"


def prose(draw: random.Random, n_words: int) -> str:
    words = [draw.choice(VOCABULARY) for _ in range(n_words)]
    return "\n".join(" ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12))


def edited(draw: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[draw.randrange(len(words))] = draw.choice(VOCABULARY)
    return " ".join(words)


def made_up_texts() -> list[str | None]:
    draw = random.Random(7)
    texts: list[str | None] = [prose(draw, draw.randint(30, 200)) for _ in range(60)]
    texts += [texts[3], texts[3], texts[4].upper(), *(edited(draw, texts[5], k) for k in (1, 1, 2, 3, 5, 8, 13)), texts[6] + "\n" + texts[7], texts[8] + " " + texts[9][:150]]
    # Odd rows.
    texts += [None, "", " \n\t ", "one", "One two three", "é" * 300, "a" * 500, "ab " * 400, "x\r\ny\x0bz\x0c\x85  w", "<|endoftext|> #$%", prose(draw, 4000)]
    return texts


def frame(spark, texts, ids=None):
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, "en" if k % 3 else None, f"s{k % 4}" if k % 5 else None, len(t or ""), "clash", 1, "clash", "clash", 5) for k, (i, t) in enumerate(zip(ids, texts, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents with unique ids."""
    return frame(spark, texts).repartition(3).cache()


@pytest.fixture(scope="session")
def odd(spark, texts):
    """The same with repeated rows, repeated ids and null ids."""
    return frame(spark, [*texts, texts[0], texts[1], texts[2], None], [*range(len(texts)), 0, 2, None, None]).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return frame(spark, [])


@pytest.fixture(scope="session")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")

"""Tokens of two tokenizers against a plain walk over both token lists."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from agora.llm import token_links
from agora.llm.token_links import Rows


def dense(m: Rows, n_columns: int) -> np.ndarray:
    out = np.zeros((len(m.starts) - 1, n_columns), dtype=int)
    for i in range(len(out)):
        out[i, m.columns[m.starts[i] : m.starts[i + 1]]] = 1
    return out


@pytest.mark.parametrize("step", [1, 7, 1 << 20])
def test_products_equal_dense_ones(monkeypatch, step):
    monkeypatch.setattr(token_links, "STEP", step)
    draw = np.random.default_rng(1)
    for n_rows, inner, n_columns in ((1, 1, 1), (5, 8, 6), (30, 12, 9), (4, 3, 50)):
        a, b = draw.random((n_rows, inner)) < 0.3, draw.random((n_columns, inner)) < 0.3
        left, right = (Rows(np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1]) for m in (a, b))
        got = np.zeros((n_rows, n_columns), dtype=int)
        for i, j, n in left.times(right.transposed(inner)):
            assert not got[i, j].any()
            got[i, j] = n
        assert (got == dense(left, inner) @ dense(right, inner).T).all()


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return token_links.tokenizer_files(folder)


def plain_alignment(files, texts):
    """For each text: both id lists, linked ids, groups, and pairs of tokens in a group."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    a_bytes = token_links.byte_level_tokens(a.get_vocab())
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.get_piece_size())]
    for text in texts:
        ids_a, ids_b, whole = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or ""), f" {text}".encode()
        if not text or b"".join(a_bytes[i] for i in ids_a) != whole or b"".join(b_bytes[i] for i in ids_b) != whole:
            yield [], [], [], [], 0
            continue
        ends = {len(b"".join(a_bytes[x] for x in ids_a[: i + 1])): i for i in range(len(ids_a))} if len(ids_a) < 3000 else dict(zip(np.cumsum([len(a_bytes[x]) for x in ids_a]).tolist(), range(len(ids_a)), strict=True))
        links, groups, shared, place, last = [], [], 0, 0, (0, 0)
        for j, y in enumerate(ids_b):
            place += len(b_bytes[y])
            if place in ends:
                i = ends[place]
                of_a, of_b = ids_a[last[0] : i + 1], ids_b[last[1] : j + 1]
                links.append((ids_a[i], y))
                groups.append(",".join(map(str, of_a)) + "|" + ",".join(map(str, of_b)))
                shared += len(of_a) * len(of_b)
                last = i + 1, j + 1
        yield ids_a, ids_b, links, groups, shared


def test_documents_equal_a_plain_walk(spark, odd, texts, files):
    strange = ["<|endoftext|> <s> </s> <unk>", "a ▁ b", "日本語のテキスト 🙂🙂", "a\x00b", " ", "é ﬁ  x \n\n y"]
    table = odd.select("doc_id", "text", "n").unionByName(spark.createDataFrame([(-i, t, 1) for i, t in enumerate(strange, 1)], "doc_id long, text string, n long"))
    rows = table.select("doc_id", "text").collect()
    plain = list(plain_alignment(files, [r["text"] for r in rows]))
    counts = Counter(link for _, _, links, _, _ in plain for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    want = Counter()
    for r, (a, b, links, groups, shared) in zip(rows, plain, strict=True):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        want[r["doc_id"], len(a), len(b), len(groups), len(links), shared, sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest] += 1
    assert any(not groups for r, (*_, groups, _) in zip(rows, plain, strict=True) if r["text"] == "a ▁ b")
    got = token_links.counted_links(table, *files).collect()
    assert Counter(map(tuple, got)) == want


def test_pairs_of_a_group(files):
    tokenizers = token_links.TwoTokenizers(*files)
    found, same = token_links.read_alignment(tokenizers, ["Verschwommenheit 🙂 of tokenization"])
    assert same.all()
    a_groups, b_groups = found.groups(found.links())
    counts, pairs = token_links.sharing(a_groups, b_groups)
    listed = [(i, j) for rows, columns, _ in pairs for i, j in zip(rows.tolist(), columns.tolist(), strict=True)]
    assert listed == [(i, j) for i in range(len(found.a)) for j in range(len(found.b)) if a_groups.columns[i] == b_groups.columns[j]]
    assert counts.sum() == len(listed) > len(found.links()[0])


def test_no_documents(nothing, files):
    assert token_links.counted_links(nothing, *files).count() == 0

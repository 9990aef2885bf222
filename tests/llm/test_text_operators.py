"""Operators on documents against brute-force versions on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from agora.llm import class_ngrams, leaks, mixing, near_copies, outliers, quality_grades, repeats, token_shards
from agora.llm.wavelet import WaveletMatrix, build

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_statistics_match_a_plain_count(docs, texts):
    got = by_id(outliers.text_statistics(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        assert got[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)), i


def test_outliers_keep_usual_texts_and_reject_strange_ones(spark):
    import random

    from .conftest import frame, prose

    draw = random.Random(3)
    texts = [prose(draw, draw.randint(80, 160)) for _ in range(300)] + [" ".join(f"{w}#$%&" * 9 for w in prose(draw, 100).split()) for _ in range(6)]
    table = frame(spark, texts).selectExpr("doc_id", "text", "'en' lang", "'s' source")
    kept = by_id(outliers.judge_documents(table), "kept")
    assert sum(kept[i] for i in range(300)) >= 297
    assert not any(kept[i] for i in range(300, 306))


def test_outliers_are_found_in_small_languages_and_sources(spark):
    import random

    from .conftest import prose

    draw = random.Random(4)
    # Made-up languages: one large, one of middle size, and two with a few documents each.
    places = [("en", "web")] * 200 + [("en", "mail")] * 9 + [("de", "web")] * 70 + [("fi", "web")] * 5 + [(None, None)] * 5
    strange = [("en", "mail"), ("de", "web"), ("fi", "web"), (None, None)]
    rows = [(i, prose(draw, draw.randint(80, 160)), *p) for i, p in enumerate(places)]
    rows += [(1000 + i, " ".join(f"{w}#$%&" * 9 for w in prose(draw, 100).split()), *p) for i, p in enumerate(strange)]
    got = by_id(outliers.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")), "kept", "distance")
    assert len(got) == len(rows)
    assert all(distance > 0 for _, distance in got.values())
    assert not any(got[1000 + i][0] for i in range(len(strange)))
    assert sum(got[i][0] for i in range(len(places))) >= len(places) - 3


def similar_groups(texts, size, percent):
    """Components of texts by brute force over all pairs."""
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return sets, label


@pytest.mark.parametrize(("node", "block"), [(3000, 600), (3, 4)])
def test_near_copies_match_all_pairs(docs, texts, monkeypatch, node, block):
    monkeypatch.setattr(near_copies, "SMALL_NODE", node)
    monkeypatch.setattr(near_copies, "BLOCK", block)
    sets, label = similar_groups(texts, 4, 80)
    got = by_id(near_copies.near_copy_groups(docs), "n_shingles", "component_id", "kept")
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in range(len(texts))}


def test_one_document_of_each_group_stays(docs, texts):
    _, label = similar_groups(texts, 5, 80)
    stay = near_copies.distinct_documents(docs)
    assert stay.columns == docs.columns
    assert sorted(r["doc_id"] for r in stay.collect()) == sorted(set(label))


def test_one_text_of_each_group_stays_whatever_its_id(spark, texts):
    from .conftest import frame

    # Made-up ids: none for a third of the texts, one id for every two of the others, and some rows twice.
    rows = [(None if i % 3 == 0 else i // 2, t) for i, t in enumerate(texts)]
    rows += rows[:9]
    _, label = similar_groups([t for _, t in rows], 5, 80)
    of_text = {t: k for (_, t), k in zip(rows, label, strict=True)}
    stay = near_copies.distinct_documents(frame(spark, [t for _, t in rows], [i for i, _ in rows])).collect()
    worded = [of_text[r["text"]] for r in stay if WORD.search(r["text"] or "")]
    assert sorted(worded) == sorted({k for (_, t), k in zip(rows, label, strict=True) if WORD.search(t or "")})
    assert len(stay) - len(worded) == sum(not WORD.search(t or "") for _, t in rows)


def test_leaks_are_found_in_spite_of_edits(spark, docs, texts):
    import random

    from .conftest import edited, frame, prose

    draw = random.Random(5)
    items = [prose(draw, n).replace("\n", " ") for n in (8, 15, 30, 60)]
    # Word for word, and with one word in ten replaced.
    holders = [prose(draw, 50) + " " + edited(draw, item, edits) + " " + prose(draw, 20) for item in items for edits in (0, len(item.split()) // 10)]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, ""), (10, "one two"), (None, items[0])], "item_id long, text string")
    found = leaks.find_leaks(frame(spark, holders), benchmark).where("item_id is not null").collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i // 2) for i in range(8)}
    assert all(r["distance"] == 0 and r["n_words"] == len(items[r["item_id"]].split()) for r in found if r["doc_id"] % 2 == 0)
    # Only the passage of two words stands in these documents.
    assert [(texts[r["doc_id"]], r["item_id"]) for r in leaks.find_leaks(docs, benchmark).collect()] == [("One two three", 10)]
    assert leaks.without_leaks(docs, benchmark).count() == len(texts)


@pytest.mark.parametrize("places", [range(20), range(18, 38), range(36, 56), [*range(10), *range(46, 56)]])
def test_leaks_are_found_where_edits_crowd(places):
    import random

    draw = random.Random(6)
    # Made-up passages of 56 words, in a class that starts at 40; 11 words at the given places are replaced.
    made_up = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    items = [made_up(56) for _ in range(200)] + [made_up(40)]
    finder = leaks.LeakFinder(list(range(201)), [" ".join(i).encode() for i in items])
    texts = []
    for item in items[:200]:
        changed = set(draw.sample(list(places), 11))
        texts.append(" ".join([*made_up(60), *("new" if k in changed else w for k, w in enumerate(item)), *made_up(60)]).encode())
    assert sum(any(leak["item_id"] == i for leak in found) for i, found in enumerate(finder.find(texts))) >= 199


def test_edit_distance_matches_the_textbook():
    draw = np.random.default_rng(0)
    for _ in range(50):
        a, b = draw.integers(0, 4, draw.integers(1, 9)), draw.integers(0, 4, draw.integers(0, 9))
        rows = [[0] * (len(b) + 1)]
        for i, x in enumerate(a):
            rows.append([i + 1])
            for j, y in enumerate(b):
                rows[-1].append(min(rows[-2][j] + (x != y), rows[-2][j + 1] + 1, rows[-1][j] + 1))
        assert leaks.edit_distances(a, b).tolist() == rows[-1]


def test_base_scores_match_a_plain_count(docs, texts):
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    counts = Counter(w for ws, h in zip(tokens, held, strict=True) if not h for w in ws)
    total = sum(counts.values())
    got = class_ngrams.scored_documents(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        i = r["doc_id"]
        expected = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens[i])
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[i], len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total)
        assert r["base_score"] == pytest.approx(expected)


@pytest.mark.parametrize(("own", "common"), [(4000, 0), (40, 0), (40, 1)])
def test_classes_predict_held_out_text_better_than_word_counts(spark, monkeypatch, own, common):
    import random

    from .conftest import VOCABULARY, frame

    # Few words are exchanged, and none is known to every task.
    monkeypatch.setattr(class_ngrams, "OWN_UNITS", own)
    monkeypatch.setattr(class_ngrams, "COMMON_SHARE", common or class_ngrams.COMMON_SHARE)
    draw = random.Random(1)
    # Words of the two halves of the vocabulary take turns.
    half = len(VOCABULARY) // 2
    texts = [" ".join(draw.choice(VOCABULARY[:half] if k % 2 else VOCABULARY[half:]) for k in range(100)) for _ in range(200)]
    r = class_ngrams.scored_documents(frame(spark, texts)).where("held_out").selectExpr("sum(score - base_score) / sum(n_tokens)").first()
    # Knowing the half is worth log10(2) = 0.3 a word, less what smoothing costs.
    assert r[0] > 0.2


def test_grades_of_held_out_documents(spark):
    import random

    from .conftest import frame, prose

    draw = random.Random(2)
    # Made-up grades: each grade has a mark of its own in the text.
    marks = ["vile nasty", "dull plain", "fine clear"]
    texts = [prose(draw, 40) + " " + marks[i % 3] for i in range(600)]
    table = frame(spark, texts)
    labels = spark.createDataFrame([(i, None if i % 3 == 0 else int(i % 3 == 2), int(i % 3 == 0)) for i in range(400)] + [(None, 1, 0), (5000, None, None)], "doc_id long, quality int, toxic int")
    graded = quality_grades.graded_documents(table, labels).where("doc_id >= 400").collect()
    assert np.mean([r["kept"] == (r["doc_id"] % 3 == 2) for r in graded]) > 0.95
    mean = [np.mean([r["expected_grade"] for r in graded if r["doc_id"] % 3 == g]) for g in range(3)]
    assert mean[0] < mean[1] < mean[2]


@pytest.mark.parametrize("large", [100_000, 2])
def test_repeated_strings_match_a_scan(docs, texts, monkeypatch, large):
    monkeypatch.setattr(repeats, "LARGE_GROUP", large)
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                removed[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(c for c, r in zip(data, removed, strict=True) if not r)
        expected[i] = (len(data), sum(removed), len(re.findall(b"\1+", bytes(removed))), hashlib.sha256(kept).hexdigest())
    assert by_id(repeats.repeat_digests(docs), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_pieces_give_the_ids_of_whole_texts(tokenizer):
    # Made-up texts with white space of all kinds in odd places.
    import pyarrow as pa

    signs = [" ", " ", " ", "a", "B", "'s", "\n", "\t", "\u00a0", "\u3000", "\u2003", "\x85", "\x1c", "\u00e9", "\u4e2d", "1", ".", "!"]
    rng = np.random.default_rng(3)
    texts = [None, "", " ", "  ", *["".join(rng.choice(signs, size)) for size in rng.integers(1, 30, 3000)]]
    encoder = token_shards.PieceEncoder(tokenizer)
    ids, sizes = encoder.encode(pa.array(texts))
    whole = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sizes.tolist() == [len(w) for w in whole]
    assert ids.tolist() == [i for w in whole for i in w]


def test_a_word_is_encoded_once_with_and_without_a_mark(tokenizer):
    import pyarrow as pa

    encoder = token_shards.PieceEncoder(tokenizer)
    texts = ["Old trees, trees! Trees. (trees) trees", "two trees. It's the trees' shade_ <|endoftext|> trees,, \u00e9t\u00e9, 7%"]
    ids, _ = encoder.encode(pa.array(texts))
    assert ids.tolist() == [i for t in texts for i in encoder.tokenizer.encode(t, add_special_tokens=False).ids]
    assert " trees" in encoder.known and not {" trees,", " trees!", " trees.", " trees'"} & set(encoder.known)


def test_tasks_share_the_encoder_of_their_worker(spark, tokenizer, scratch):
    docs = spark.range(40, numPartitions=4).select(F.col("id").alias("doc_id"), F.lit("old trees").alias("text"))
    token_shards.write_shards(docs, f"{scratch}/shards", tokenizer)

    def loaded(batches):
        import pyarrow as pa

        for _ in batches:
            yield pa.RecordBatch.from_pylist([{"n": token_shards.encoder_of.cache_info().currsize}])

    found = spark.range(40, numPartitions=8).mapInArrow(loaded, "n long").collect()
    assert 1 in {r["n"] for r in found}


def test_token_shards_read_back_what_the_tokenizer_gives(docs, texts, tokenizer):
    from tokenizers import Tokenizer

    encoder, start, expected = Tokenizer.from_file(tokenizer), 0, {}
    for i, text in enumerate(texts):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    assert by_id(token_shards.token_shards(docs, tokenizer), "start", "n_tokens", "ids_crc32") == expected


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_wavelet_matrix_answers_like_a_list(size, monkeypatch):
    monkeypatch.setattr("agora.llm.wavelet.BLOCK_BITS", 128)
    tokens = np.random.default_rng(1).zipf(1.5, size) % 70_000
    matrix = WaveletMatrix(build(tokens))
    assert matrix.tokens().tolist() == tokens.tolist()
    assert [matrix.access(i) for i in range(0, size, 37)] == tokens[::37].tolist()
    for token in (1, 2, 77, 69_999):
        places = np.flatnonzero(tokens == token).tolist()
        assert matrix.rank(token) == len(places)
        assert matrix.rank(token, size // 2) == sum(p < size // 2 for p in places)
        assert [matrix.select(token, k) for k in range(len(places) + 1)] == [*places, -1]


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.mix(docs, block_words=16).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    taken, target, whole = Counter(), {}, {}
    for r in rows:
        assert r["taken"] <= 3 * r["size"]
        taken[r["target"], r["source_size"]] += r["taken"]
        target[r["target"], r["source_size"]], whole[r["source_size"]] = r["target"], r["source_size"]
    assert all(abs(taken[k] - t) <= 0.03 * t + 32 for k, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    again = {r["doc_id"]: r["taken"] for r in mixing.mix(docs.repartition(5), block_words=16).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in rows}


def test_mixed_documents_hold_the_words_taken(docs):
    taken = sum(r["taken"] for r in mixing.mix(docs, block_words=16).collect())
    mixed = mixing.mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r["text"])) for r in mixed.collect()) == taken


def test_short_passages_are_found_unchanged(spark):
    docs = spark.createDataFrame([(1, "Red fish, blue fish swim"), (1, "blue"), (None, "red fish,"), (4, "fish swim red"), (5, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "red FISH,"), (8, "Blue"), (9, "fish swim"), (9, "swim blue"), (10, " "), (11, None)], "item_id long, text string")
    got = Counter((r["doc_id"], r["item_id"], r["first_word"], r["n_words"]) for r in leaks.find_leaks(docs, benchmark).collect())
    assert got == Counter([(1, 7, 0, 2), (1, 8, 2, 1), (1, 9, 3, 2), (1, 8, 0, 1), (None, 7, 0, 2), (4, 9, 0, 2)])
    assert leaks.without_leaks(docs, benchmark).count() == 5
    assert {r["doc_id"] for r in leaks.without_leaks(docs, benchmark, least_words=2).collect()} == {1, 5}


def test_shard_counts_are_draws_that_meet_the_totals():
    counts = np.array([700, 0, 200, 60])
    shards = list(mixing.shard_counts(counts, 10, 0, 9, 100))
    drawn = np.array([held for _, _, held in shards])
    assert (drawn.sum(axis=0) == counts).all() and drawn.sum(axis=1).tolist() == [100] * 9 + [60]
    assert all((before == drawn[:i].sum(axis=0)).all() for i, before, _ in shards)
    assert len(set(drawn[:9, 0].tolist())) > 3
    # Tasks that make other shards agree.
    some = list(mixing.shard_counts(counts, 10, 4, 6, 100))
    assert [(i, held.tolist()) for i, _, held in some] == [(i, drawn[i].tolist()) for i in (4, 5, 6)]
    # As even as independent draws: the spread of a hypergeometric count.
    many = np.array([h for _, _, h in mixing.shard_counts(np.array([30_000, 70_000]), 1000, 0, 999, 100)])[:, 0]
    assert many.mean() == 30 and 4.1 < many.std() < 5.1
    huge = mixing.drawn(np.array([3, 6, 1]) * 10**12, 5 * 10**12, np.random.default_rng(0))
    assert huge.sum() == 5 * 10**12 and abs(huge / 10**12 - [1.5, 3, 0.5]).max() < 1e-4


def test_shards_hold_the_words_taken(odd):
    rows = mixing.mixed_shards(odd, block_words=16, shard_slots=50).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert all(sizes[i] == 50 for i in range(len(sizes) - 1)) and sizes[len(sizes) - 1] <= 50
    assert {(r["shard"], r["place"]) for r in rows} == {(i, k) for i, n in sizes.items() for k in range(n)}
    assert max(len(WORD.findall(r["text"])) for r in rows) == 16
    taken = Counter(w for r in rows for w in WORD.findall(r["text"]))
    texts = {(r["doc_id"], r["text"]): WORD.findall(r["text"] or "") for r in odd.collect()}
    assert taken.total() == sum(r["taken"] for r in mixing.mix(odd, block_words=16, shard_slots=50).collect())
    assert set(taken) <= {w for words in texts.values() for w in words}


def operators(tokenizer, benchmark, labels):
    return {
        "outliers": outliers.judge_documents, "perplexity": class_ngrams.scored_documents, "near copies": near_copies.near_copy_groups,
        "repeats": repeats.repeat_digests, "sizes": mixing.mixed_sizes, "tokens": lambda d: token_shards.token_shards(d, tokenizer),
        "grades": lambda d: quality_grades.graded_documents(d, labels), "leaks": lambda d: leaks.without_leaks(d, benchmark),
    }


@pytest.mark.parametrize("name", ["outliers", "perplexity", "near copies", "repeats", "sizes", "tokens", "grades", "leaks"])
def test_odd_and_empty_tables(spark, odd, nothing, tokenizer, name):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    operator = operators(tokenizer, benchmark, labels)[name]
    result = operator(odd)
    assert Counter(r["doc_id"] for r in result.collect()) == Counter(r["doc_id"] for r in odd.select("doc_id").collect())
    assert operator(nothing).count() == 0

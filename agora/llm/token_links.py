"""Which tokens of two tokenizers stand for the same text.

Both tokenizers cut the same bytes.  A sparse matrix says which bytes each
token covers (a row for each token), and the product of one tokenizer's matrix
with the transposed matrix of the other counts the bytes that two tokens share.
Tokens that overlap and end at the same byte are linked.  Where tokens of both
end, a group of tokens ends too; a second pair of matrices, tokens by groups,
gives the tokens that share a group.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.groups import stored
from agora.llm.text import slices
from agora.llm.token_shards import PieceEncoder

# Entries of a matrix that are multiplied at once.
STEP = 1 << 20

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_shared long, groups_sha256 string, pairs binary, times binary"
COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_shared long, n_best long, count_sum long, groups_sha256 string"


@dataclass
class Rows:
    """A sparse matrix of zeros and ones by rows: row i holds ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_sizes(cls, sizes: np.ndarray) -> Rows:
        """Rows that cover the columns one after another, ``sizes[i]`` of them in row i."""
        starts = np.concatenate([[0], np.cumsum(sizes)])
        return cls(starts, np.arange(starts[-1]))

    def transposed(self, n_columns: int) -> Rows:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=n_columns))])
        return Rows(starts, rows[np.argsort(self.columns, kind="stable")])

    def times(self, other: Rows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The product with ``other``: row, column and value of its entries, for some rows at a time.

        Each row is the sum of those rows of ``other`` that its columns name.
        """
        begin, n_rows = 0, len(self.starts) - 1
        while begin < n_rows:
            end = max(begin + 1, int(np.searchsorted(self.starts, self.starts[begin] + STEP, side="right")) - 1)
            named = self.columns[self.starts[begin] : self.starts[end]]
            row = np.repeat(np.arange(begin, end), np.diff(self.starts[begin : end + 1]))
            sizes = other.starts[named + 1] - other.starts[named]
            place = np.repeat(other.starts[named] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            row, column = np.repeat(row, sizes), other.columns[place]
            same = (row[1:] == row[:-1]) & (column[1:] <= column[:-1])
            if (column[1:][same] < column[:-1][same]).any():
                order = np.lexsort((column, row))
                row, column = row[order], column[order]
            first = np.ones(len(row), dtype=bool)
            first[1:] = (row[1:] != row[:-1]) | (column[1:] != column[:-1])
            at = np.flatnonzero(first)
            yield row[at], column[at], np.diff(at, append=len(row))
            begin = end


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary.

    Such a vocabulary writes each byte as one character: printable bytes of
    Latin-1 as themselves, and the others as U+0100 and following, in order.
    """
    printable = {*range(33, 127), *range(161, 256)} - {173}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        out[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return out


class TwoTokenizers:
    """A byte-level BPE tokenizer (a) and a sentence-piece model (b) side by side."""

    def __init__(self, a_file: str, b_file: str):
        from sentencepiece import SentencePieceProcessor

        self.a = PieceEncoder(a_file)
        self.a.tokenizer.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=b_file)
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.a_bytes = pa.array(byte_level_tokens(self.a.tokenizer.get_vocab()), pa.large_binary())
        self.b_bytes = pa.array([bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces], pa.large_binary())
        # Every id in decimals, before a comma, a bar and a semicolon.
        self.n_ids = max(len(self.a_bytes), len(self.b_bytes))
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.n_ids)], pa.large_string())

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has, for both tokenizers."""
        a, n_a = self.a.encode(pa.array([" " + t for t in texts], pa.large_string()))
        found = self.b.encode(texts, num_threads=1)
        n_b = np.array([len(f) for f in found], dtype=np.int64)
        return a.astype(np.int64), n_a, np.fromiter(chain.from_iterable(found), dtype=np.int64, count=int(n_b.sum())), n_b


@dataclass
class Alignment:
    """Tokens of texts in a row: ids, sizes in bytes and tokens per text, for both tokenizers.  All cover the same bytes."""

    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray

    def overlaps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places of two tokens that share bytes, and how many bytes they share."""
        a, b = Rows.of_sizes(self.a_sizes), Rows.of_sizes(self.b_sizes)
        return a.times(b.transposed(int(b.starts[-1])))

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of two tokens that end together."""
        a_ends, b_ends = np.cumsum(self.a_sizes), np.cumsum(self.b_sizes)
        found = [(i[same], j[same]) for i, j, _ in self.overlaps() for same in [a_ends[i] == b_ends[j]]]
        return (np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])) if found else (np.zeros(0, dtype=np.int64),) * 2

    def groups(self, links: tuple[np.ndarray, np.ndarray]) -> tuple[Rows, Rows]:
        """Which group each token belongs to, as matrices of tokens by groups; a group ends where tokens of both do."""
        out = []
        for linked, count in zip(links, (len(self.a), len(self.b)), strict=True):
            ends = np.zeros(count + 1, dtype=np.int64)
            ends[linked + 1] = 1
            out.append(Rows(np.arange(count + 1), np.cumsum(ends)[:-1]))
        return out[0], out[1]


def sharing(a_groups: Rows, b_groups: Rows) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """With how many tokens of b each token of a shares its group, and an iterator over these pairs.

    A group may be very large where two tokenizers never meet, so the pairs
    are only made if the caller reads them.
    """
    members = b_groups.transposed(int(b_groups.columns.max(initial=-1)) + 1)
    return np.diff(members.starts)[a_groups.columns], a_groups.times(members)


def read_alignment(tokenizers: TwoTokenizers, texts: list[str]) -> tuple[Alignment, np.ndarray]:
    """Cut texts with both tokenizers; returns the tokens of those that both give back exactly, and which texts these are."""
    a, n_a, b, n_b = tokenizers.tokens(texts)
    same = np.ones(len(texts), dtype=bool)
    for ids, sizes, table in ((a, n_a, tokenizers.a_bytes), (b, n_b, tokenizers.b_bytes)):
        joined = table.take(pa.array(ids))
        offsets = np.frombuffer(joined.buffers()[1], dtype=np.int64, count=len(ids) + 1) if len(ids) else np.zeros(1, dtype=np.int64)
        data, ends = memoryview(joined.buffers()[2] or b""), np.concatenate([[0], np.cumsum(sizes)])
        same &= [bytes(data[s:e]) == b" " + t.encode() for s, e, t in zip(offsets[ends[:-1]].tolist(), offsets[ends[1:]].tolist(), texts, strict=True)]
    a, b = a[np.repeat(same, n_a)], b[np.repeat(same, n_b)]
    a_sizes, b_sizes = (pc.binary_length(t).to_numpy()[i] for t, i in ((tokenizers.a_bytes, a), (tokenizers.b_bytes, b)))
    return Alignment(a, b, a_sizes, b_sizes, n_a[same], n_b[same]), same


def _written_groups(tokenizers: TwoTokenizers, found: Alignment, a_group: np.ndarray, b_group: np.ndarray) -> list[str]:
    """A digest of each text's groups, written as ``a1,a2|b1;a3|b2,b3`` with the ids of both tokenizers."""
    n_groups = int(a_group[-1]) + 1 if len(a_group) else 0
    a_until, b_until = (np.cumsum(np.bincount(g, minlength=n_groups)) for g in (a_group, b_group))
    codes = np.empty(len(found.a) + len(found.b), dtype=np.int64)
    for ids, group, before, mark in ((found.a, a_group, np.concatenate([[0], b_until])[a_group], 1), (found.b, b_group, a_until[b_group], 2)):
        last = np.diff(group, append=-1) != 0
        codes[np.arange(len(ids)) + before] = ids + tokenizers.n_ids * np.where(last, mark, 0)
    written = tokenizers.written.take(pa.array(codes))
    if not len(codes):
        return []
    offsets, data = np.frombuffer(written.buffers()[1], dtype=np.int64, count=len(codes) + 1), memoryview(written.buffers()[2])
    ends = offsets[np.concatenate([[0], np.cumsum(found.n_a + found.n_b)])].tolist()
    return [hashlib.sha256(data[s : e - 1]).hexdigest() for s, e in zip(ends[:-1], ends[1:], strict=True)]


_loaded: dict[tuple[str, str], TwoTokenizers] = {}


def align_documents(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align the tokens of every document of ``docs`` (doc_id, text).

    Counts tokens, groups, links and pairs of tokens that share a group
    (n_shared).  ``pairs`` holds the document's distinct pairs of linked ids,
    each as a * 2^32 + b in 64 bits, and ``times`` how often each is linked, in
    32 bits.  Null and empty texts have no tokens, and neither has a text that
    a tokenizer does not give back exactly.  Each row stands for itself, so
    repeated rows and null ids stay; other columns are left out.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _loaded[a_file, b_file] = _loaded.get((a_file, b_file)) or TwoTokenizers(a_file, b_file)
        for batch in slices(batches, "text", 1 << 20):
            filled = np.flatnonzero(pc.fill_null(pc.greater(pc.binary_length(batch.column("text")), 0), False).to_numpy(zero_copy_only=False))
            found, same = read_alignment(tokenizers, batch.column("text").take(pa.array(filled)).to_pylist())
            i, j = found.links()
            a_groups, b_groups = found.groups((i, j))
            text_of_a = np.repeat(np.arange(len(found.n_a)), found.n_a)
            n_shared, _ = sharing(a_groups, b_groups)

            # The distinct pairs of each text.
            keys, text = (found.a[i] << 32) | found.b[j], text_of_a[i]
            order = np.lexsort((keys, text))
            keys, text = keys[order], text[order]
            first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])])[: len(keys)])
            times, keys = np.diff(first, append=len(keys)).astype("<u4"), keys[first]
            bounds = np.searchsorted(text[first], np.arange(len(found.n_a) + 1)).tolist()

            rows = filled[same]
            n_links = np.bincount(text, minlength=len(rows))
            columns = {"doc_id": batch.column("doc_id")}
            for name, values in (("n_a", found.n_a), ("n_b", found.n_b), ("n_groups", n_links), ("n_links", n_links), ("n_shared", np.bincount(text_of_a, n_shared, minlength=len(rows)))):
                column = np.zeros(batch.num_rows, dtype=np.int64)
                column[rows] = values
                columns[name] = pa.array(column)
            for name, values, empty, kind in (
                ("groups_sha256", _written_groups(tokenizers, found, a_groups.columns, b_groups.columns), "", pa.string()),
                ("pairs", [keys[s:e].tobytes() for s, e in zip(bounds[:-1], bounds[1:], strict=True)], b"", pa.binary()),
                ("times", [times[s:e].tobytes() for s, e in zip(bounds[:-1], bounds[1:], strict=True)], b"", pa.binary()),
            ):
                column = [empty] * batch.num_rows
                for row, value in zip(rows.tolist(), values, strict=True):
                    column[row] = value
                columns[name] = pa.array(column, kind)
            yield pa.record_batch(columns)
        # The worker process lives on, maybe for other jobs.
        tokenizers.a.forget()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often the documents of ``align_documents`` link each pair of ids: a, b, n, and whether no other a has more links with this b.

    Of two tokens that end together, one ends with all of the other.  A token
    has few endings, so the number of pairs is bounded by the vocabularies,
    however large the corpus is.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, held = np.zeros(0, dtype=np.int64), np.zeros(0), []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys = np.concatenate([pairs, *[k for k, _ in held]])
            distinct, place = np.unique(keys, return_inverse=True)
            return distinct, np.bincount(place, np.concatenate([n, *[t for _, t in held]]), minlength=len(distinct))

        for batch in batches:
            for keys, times in zip(batch.column("pairs").to_pylist(), batch.column("times").to_pylist(), strict=True):
                held.append((np.frombuffer(keys, dtype=np.int64), np.frombuffer(times, dtype="<u4")))
            if sum(len(k) for k, _ in held) > 1_000_000:
                pairs, n = merged()
                held.clear()
        pairs, n = merged()
        yield pa.record_batch({"a": pa.array(pairs >> 32), "b": pa.array(pairs & 0xFFFFFFFF), "n": pa.array(n.astype(np.int64))})

    counts = aligned.select("pairs", "times").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def counted_links(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align every document of ``docs`` and rate its links by how common they are in all of them.

    ``n_best`` counts the links to the token that is linked most often with
    their b token, ties included; ``count_sum`` adds up the counts of all links.
    """
    aligned = stored(align_documents(docs, a_file, b_file), "token-links")
    table = pair_counts(aligned).toArrow()
    keys = (table.column("a").to_numpy() << 32) | table.column("b").to_numpy()
    order = np.argsort(keys)
    shared = docs.sparkSession.sparkContext.broadcast((keys[order], table.column("n").to_numpy()[order], table.column("best").to_numpy()[order]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = shared.value
        for batch in batches:
            n_best, count_sum = [], []
            for pairs, times in zip(batch.column("pairs").to_pylist(), batch.column("times").to_pylist(), strict=True):
                at, n = np.searchsorted(known, np.frombuffer(pairs, dtype=np.int64)), np.frombuffer(times, dtype="<u4").astype(np.int64)
                n_best.append(int(n[best[at]].sum()))
                count_sum.append(int((n * counts[at]).sum()))
            columns = {name: batch.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_shared")}
            yield pa.record_batch({**columns, "n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64()), "groups_sha256": batch.column("groups_sha256")})

    return aligned.mapInArrow(rate, COUNTED)


def tokenizer_files(folder: str) -> tuple[str, str]:
    """The byte-level vocabulary and the sentence-piece model in a folder of tokenizers."""
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")

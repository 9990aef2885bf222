"""Token shards: a corpus as token ids in wavelet-matrix files, in document order.

Documents are range-partitioned by id, so that shards follow each other in
ascending order and no task holds more than its range.  Every task encodes
its texts and writes a shard whenever it holds enough tokens.  The returned
table of shards is small: one row for a few million tokens.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.lineage import work_folder
from agora.llm.files import NewFile, read_file
from agora.llm.text import slices
from agora.llm.wavelet import WaveletMatrix, build

SHARD_TOKENS = 4_000_000
SHARDS = "uri string, part int, number int, n_docs long, n_tokens long"
DOCS = "doc_id long, start long, n_tokens long, ids_crc32 long"

# Distinct pieces of text that a Python worker remembers the ids of, and those that it keeps for good: the first it sees, which are mostly frequent.
REMEMBERED = 800_000
KEPT = 220_000

# New pieces that the tokenizer gets as one text.
JOINED = 100

MARKS = pa.array(list(string.punctuation))


def blank_at(texts: pa.Array, place: int) -> np.ndarray:
    """Whether each text has white space at a place, counted from its end if negative."""
    return pc.utf8_is_space(pc.utf8_slice_codeunits(texts, place, place + 1 or None)).to_numpy(zero_copy_only=False)


def strings(texts: pa.Array) -> list[str]:
    """What ``to_pylist`` gives, in a fraction of its time."""
    return texts.to_numpy(zero_copy_only=False).tolist()


class _Known(dict):
    """Numbers pieces in the order of their first lookup and lists the new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, asking it once for each distinct piece.

    Such a tokenizer splits text before it merges, and always splits at a
    blank that stands between two characters that are not white space, and
    between a letter or digit and a punctuation mark.  The ids of a text are
    those of its pieces, cut at these blanks and before a mark that ends a word.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Byte-level tokens are written with one character per byte.
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known = _Known()
        self.ends = np.zeros(1, dtype=np.int32)
        self.ids = np.zeros(0, dtype=np.uint32)

    def forget(self) -> None:
        """Drop all pieces but the first ones."""
        kept = _Known()
        kept.update(islice(self.known.items(), KEPT))
        self.known, self.ends = kept, self.ends[: KEPT + 1].copy()
        self.ids = self.ids[: self.ends[-1]].copy()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids of each text; a null text has none."""
        if len(self.known) > REMEMBERED:
            self.forget()
        which, docs = self._pieces(texts)
        if self.known.new:
            ids, sizes = self._encode_new(self.known.new)
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes, dtype=np.int32)])
            self.ids = np.concatenate([self.ids, ids])
            self.known.new.clear()
        sizes = np.diff(self.ends)[which]
        ends = np.zeros(len(which) + 1, dtype=np.int32)
        np.cumsum(sizes, out=ends[1:])
        at = np.repeat(self.ends[which] - ends[:-1], sizes)
        at += np.arange(ends[-1], dtype=np.int32)
        return self.ids[at], np.diff(ends[docs]).astype(np.int64)

    def _encode_new(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces in a row, and the number of ids of each.

        The tokenizer is slow on many short texts, so pieces that it splits from
        each other anyway are joined; bytes then tell whose ids are whose.
        """
        listed = pa.array(pieces, pa.string())
        plain = pc.starts_with(listed, " ").to_numpy(zero_copy_only=False) & ~blank_at(listed, 1) & ~blank_at(listed, -1)
        begins = np.arange(len(pieces)) % JOINED == 0
        begins[1:] |= ~(plain[1:] & plain[:-1])
        bounds = [*np.flatnonzero(begins).tolist(), len(pieces)]
        texts = ["".join(pieces[a:b]) for a, b in pairwise(bounds)]
        got = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, dtype=np.uint32) for e in got])
        token_ends = np.cumsum(self.token_bytes[ids])
        piece_ends = np.cumsum(pc.binary_length(listed).to_numpy(), dtype=np.int64)
        ends = np.searchsorted(token_ends, piece_ends, side="right")
        return ids, np.diff(ends, prepend=0)

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all pieces of the texts in a row, and where each text starts and ends among them."""
        split = pc.split_pattern(pc.fill_null(texts, ""), " ")
        coded = split.flatten().dictionary_encode()
        words, word = strings(coded.dictionary), coded.indices.to_numpy()
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        # A word stays with the one before it if either has white space, or nothing, at the blank between them.
        empty = pc.equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
        opens, closes = empty | blank_at(coded.dictionary, 0), empty | blank_at(coded.dictionary, -1)
        cut = np.ones(len(word) + 1, dtype=bool)
        cut[1:-1] = ~(closes[word[:-1]] | opens[word[1:]])
        cut[starts] = True
        bounds = np.flatnonzero(cut)
        first = np.zeros(len(word) + 1, dtype=bool)
        first[starts] = True

        # Each word is two pieces: the second is the mark after its last letter or digit, or empty.
        last = pc.utf8_slice_codeunits(coded.dictionary, -1)
        marked = pc.and_(pc.is_in(last, value_set=MARKS), pc.ascii_is_alnum(pc.utf8_slice_codeunits(coded.dictionary, -2, -1)))
        stems = pc.if_else(marked, pc.utf8_slice_codeunits(coded.dictionary, 0, -1), coded.dictionary)
        marks = pc.if_else(marked, last, "")
        numbers = np.stack([self._numbers(pc.binary_join_element_wise(pa.scalar("", stems.type), stems, pa.scalar(" ", stems.type))), self._numbers(marks)], axis=1)
        which = numbers[word[bounds[:-1]]]
        for i in np.flatnonzero(first[bounds[:-1]] | (np.diff(bounds) > 1)).tolist():
            start, end = bounds[i], bounds[i + 1]
            piece = " ".join([words[w] for w in word[start:end].tolist()])
            which[i] = self.known[piece if first[start] else " " + piece], self.known[""]
        return which.ravel(), 2 * np.searchsorted(bounds, starts)

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        coded = pieces.dictionary_encode()
        distinct = strings(coded.dictionary)
        return np.fromiter(map(self.known.__getitem__, distinct), dtype=np.int32, count=len(distinct))[coded.indices.to_numpy()]


@cache
def encoder_of(path: str) -> PieceEncoder:
    """The encoder that all tasks of a Python worker share.

    Spark sends a task's own functions with copies of the variables that they
    name, but finds this one in its module, where it outlives the task.
    """
    return PieceEncoder(path)


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write ``docs`` (doc_id, text) as token shards; returns one row per shard.

    Null and empty texts hold the end id alone.  Rows with a null doc_id come
    first, and rows that repeat a doc_id follow each other by text.  Columns
    other than these two are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        part, number, held = TaskContext.get().partitionId(), 0, []

        def flush() -> pa.RecordBatch:
            ids, sizes, tokens = (list(x) for x in zip(*held, strict=True))
            table = pa.record_batch({"doc_id": pa.concat_arrays(ids), "n_tokens": pa.array(np.concatenate(sizes))})
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(table)
            tokens = np.concatenate(tokens)
            file = NewFile(folder, f"shard-{part:06d}-{number:06d}", ".wavm")
            file.write(build(tokens, {"documents": sink.getvalue().to_pybytes()}))
            file.close()
            held.clear()
            return pa.RecordBatch.from_pylist([{"uri": file.uri, "part": part, "number": number, "n_docs": table.num_rows, "n_tokens": len(tokens)}], schema=pa.schema([("uri", pa.string()), ("part", pa.int32()), ("number", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

        for batch in slices(batches, "text"):
            ids, sizes = encoder.encode(batch.column("text"))
            ends = np.cumsum(sizes)
            held.append((batch.column("doc_id").cast(pa.int64()), sizes + 1, np.insert(ids, ends, end_id).astype(np.uint32)))
            if sum(len(t) for _, _, t in held) >= shard_tokens:
                yield flush()
                number += 1
        if held:
            yield flush()
        # The worker process lives on, maybe for other jobs.
        encoder.forget()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    listed = f"{folder.rstrip('/')}/_shards"
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SHARDS).write.parquet(listed)
    return docs.sparkSession.read.parquet(listed)


def read_documents(shards: DataFrame) -> DataFrame:
    """One row per document of token shards: where its ids start in the corpus, how many, and their CRC-32."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("uri", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = WaveletMatrix(read_file(row["uri"]))
                listed = pa.ipc.open_stream(matrix.extra("documents")).read_all()
                sizes = listed.column("n_tokens").to_numpy()
                ends = np.cumsum(sizes)
                raw = memoryview(matrix.tokens().astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                yield pa.record_batch({"doc_id": listed.column("doc_id").combine_chunks(), "start": pa.array(ends - sizes + row["start"]), "n_tokens": pa.array(sizes), "ids_crc32": pa.array(crc, pa.int64())})

    # The window leaves one partition; a shard is a few megabytes of work, so each goes to a task of its own.
    return placed.repartition(max(1, shards.count()), "uri").mapInArrow(read, DOCS)


def token_shards(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write ``docs`` as token shards in a new shared folder and read every document back from the files."""
    folder = work_folder(docs.sparkSession, "token-shards")
    return read_documents(write_shards(docs, folder, tokenizer, end_id))

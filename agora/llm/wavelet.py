"""A compressed token file that answers queries without being unpacked.

A wavelet matrix stores a sequence as one bit-plane per bit of its codes.
Each plane is the sequence's next bit, after a stable split of the sequence
by the bits above.  Rank on the planes gives the token at a position, the
occurrences before a position, and the position of the k-th occurrence.

Codes are ranks of the tokens by frequency, so upper planes are mostly zero
and compress well.  Planes are compressed in blocks with the count of ones
before each block: a lookup unpacks one block per plane.
"""

from __future__ import annotations

import json
import struct
from functools import lru_cache

import numpy as np
import zstandard

MAGIC = b"WAVM0001"
BLOCK_BITS = 1 << 18


def build(tokens: np.ndarray, extra: dict[str, bytes] | None = None) -> bytes:
    """The file of a token sequence (unsigned 32-bit ids), with named ``extra`` sections."""
    tokens = np.asarray(tokens, dtype=np.uint32)
    alphabet, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True) if len(tokens) and tokens.max() > 1 << 22 else _dense(tokens)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), dtype=np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    seq = rank[codes].astype(np.uint16 if len(order) <= 1 << 16 else np.uint32)
    bits = max(1, int(len(order) - 1).bit_length()) if len(order) else 1

    squeeze = zstandard.ZstdCompressor(level=1)
    sections = {"alphabet": squeeze.compress(alphabet[order].astype("<u4").tobytes()), **(extra or {})}
    planes = []
    for level in range(bits):
        ones = (seq >> (bits - 1 - level)) & 1 != 0
        packed = np.packbits(ones, bitorder="little")
        before, blocks = [0], []
        for start in range(0, len(seq), BLOCK_BITS):
            blocks.append(squeeze.compress(packed[start // 8 : (start + BLOCK_BITS) // 8].tobytes()))
            before.append(before[-1] + int(np.count_nonzero(ones[start : start + BLOCK_BITS])))
        planes.append({"before": before, "sizes": [len(b) for b in blocks]})
        sections[f"plane{level}"] = b"".join(blocks)
        seq = np.concatenate([seq[~ones], seq[ones]])
    header = {"length": len(tokens), "bits": bits, "planes": planes, "sections": {k: len(v) for k, v in sections.items()}}
    head = json.dumps(header).encode()
    return b"".join([MAGIC, struct.pack("<I", len(head)), head, *sections.values()])


def _dense(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What np.unique gives, by counting instead of sorting."""
    counts = np.bincount(tokens, minlength=1) if len(tokens) else np.zeros(0, dtype=np.int64)
    alphabet = np.flatnonzero(counts)
    place = np.zeros(len(counts), dtype=np.uint32)
    place[alphabet] = np.arange(len(alphabet), dtype=np.uint32)
    return alphabet, place[tokens], counts[alphabet]


class WaveletMatrix:
    """Reads a file made by :func:`build`."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a wavelet token file")
        size = struct.unpack("<I", data[8:12])[0]
        self._header = json.loads(data[12 : 12 + size])
        self.length, self.bits = self._header["length"], self._header["bits"]
        self._sections, at = {}, 12 + size
        for name, n in self._header["sections"].items():
            self._sections[name] = data[at : at + n]
            at += n
        if at != len(data):
            raise ValueError("token file is cut off")
        self.alphabet = np.frombuffer(zstandard.decompress(self._sections["alphabet"]), dtype="<u4")
        self._code = {int(t): i for i, t in enumerate(self.alphabet)}
        self._zeros = [self.length - p["before"][-1] for p in self._header["planes"]]
        self._block = lru_cache(maxsize=64)(self._unpack)

    def extra(self, name: str) -> bytes:
        return self._sections[name]

    def _unpack(self, level: int, block: int) -> np.ndarray:
        sizes = self._header["planes"][level]["sizes"]
        at = sum(sizes[:block])
        raw = zstandard.decompress(self._sections[f"plane{level}"][at : at + sizes[block]])
        n = min(BLOCK_BITS, self.length - block * BLOCK_BITS)
        return np.unpackbits(np.frombuffer(raw, dtype=np.uint8), count=n, bitorder="little").view(bool)

    def _ones(self, level: int, i: int) -> int:
        """Ones among the first i bits of a plane."""
        block, rest = divmod(i, BLOCK_BITS)
        before = self._header["planes"][level]["before"][block]
        return before + (int(np.count_nonzero(self._block(level, block)[:rest])) if rest else 0)

    def access(self, i: int) -> int:
        """The token at position i."""
        if not 0 <= i < self.length:
            raise IndexError(i)
        code = 0
        for level in range(self.bits):
            one = bool(self._block(level, i // BLOCK_BITS)[i % BLOCK_BITS])
            ones = self._ones(level, i)
            i = self._zeros[level] + ones if one else i - ones
            code = code * 2 + one
        return int(self.alphabet[code])

    def _range(self, code: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a code before position ``end`` lie below the last plane."""
        lo, hi = 0, end
        for level in range(self.bits):
            a, b = self._ones(level, lo), self._ones(level, hi)
            one = code >> (self.bits - 1 - level) & 1
            lo, hi = (self._zeros[level] + a, self._zeros[level] + b) if one else (lo - a, hi - b)
        return lo, hi

    def rank(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token among the first ``end`` positions (all by default)."""
        if token not in self._code:
            return 0
        lo, hi = self._range(self._code[token], self.length if end is None else min(end, self.length))
        return hi - lo

    def select(self, token: int, k: int) -> int:
        """Position of the k-th occurrence of a token, counted from 0; -1 if there are fewer."""
        if not 0 <= k < self.rank(token):
            return -1
        code = self._code[token]
        at = self._range(code, 0)[0] + k
        for level in reversed(range(self.bits)):
            one = code >> (self.bits - 1 - level) & 1
            at = self._find(level, bool(one), at - self._zeros[level] if one else at)
        return at

    def _find(self, level: int, bit: bool, k: int) -> int:
        """Position of the k-th one or zero of a plane."""
        before = np.array(self._header["planes"][level]["before"])
        if not bit:
            before = np.minimum(np.arange(len(before)) * BLOCK_BITS, self.length) - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        return block * BLOCK_BITS + int(np.flatnonzero(self._block(level, block) == bit)[k - before[block]])

    def tokens(self) -> np.ndarray:
        """The whole sequence, undoing the splits from the last plane up."""
        codes = np.zeros(self.length, dtype=np.uint32 if self.bits > 16 else np.uint16)
        for level in reversed(range(self.bits)):
            blocks = [self._unpack(level, b) for b in range(len(self._header["planes"][level]["sizes"]))]
            ones = np.concatenate(blocks) if blocks else np.zeros(0, dtype=bool)
            above = np.empty_like(codes)
            above[~ones] = codes[: self._zeros[level]]
            above[ones] = codes[self._zeros[level] :] | (1 << (self.bits - 1 - level))
            codes = above
        return self.alphabet[codes] if self.length else np.zeros(0, dtype="<u4")

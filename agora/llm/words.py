"""Hashes of all words of many texts at once.

Texts are joined into one array of bytes, and every step is a pass over that
array, so a word costs some ten nanoseconds instead of a Python object.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; distinct numbers stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = np.ones(1, dtype=np.uint64)


def _power_table(n: int) -> np.ndarray:
    """The first n powers of the base, modulo 2^64."""
    global _powers
    while len(_powers) < n:
        _powers = np.concatenate([_powers, _powers * np.uint64(pow(_BASE, len(_powers), 1 << 64))])
    return _powers


@dataclass
class Words:
    """Words of texts in a row: ``hashes``, ``starts`` (the first word of each text, and the end of the last), and ``endings``, the last three bytes of each word as a number."""

    hashes: np.ndarray
    starts: np.ndarray
    endings: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def hash_words(texts: list[bytes], lower: bool = True) -> Words:
    """Split texts at white space and hash every word, with A-Z in lower case unless told otherwise."""
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), dtype=np.uint8)
    gap = SPACE[data]
    first = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    last = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    size = last - first
    data = LOWER[data] if lower else data
    # Letters count by their place in the word; white space counts as nothing.
    letters = np.flatnonzero(~gap)
    before = np.cumsum(size) - size
    place = np.arange(len(letters), dtype=np.int64) - np.repeat(before, size)
    values = (data[letters].astype(np.uint64) + np.uint64(1)) * _power_table(int(size.max(initial=1)))[place]
    hashes = mixed(np.add.reduceat(values, before)) if len(first) else np.zeros(0, dtype=np.uint64)
    ends = np.cumsum([1 + len(t) for t in texts], dtype=np.int64)
    endings = data[last - 1].astype(np.int64)
    for back in (2, 3):
        endings |= np.where(size >= back, data[last - back], 0).astype(np.int64) << (8 * (back - 1))
    return Words(hashes, np.searchsorted(first, np.concatenate([[0], ends])), endings)


def runs_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` words in a row, by the place of the first."""
    out = hashes[: max(0, len(hashes) - size + 1)].copy()
    for i in range(1, size):
        out = mixed(out * np.uint64(_BASE) + hashes[i : i + len(out)])
    return out

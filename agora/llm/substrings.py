"""Hashes of all substrings of some lengths, and a choice of places in text that depends on nearby bytes alone.

Each string of ``LENGTH`` bytes is assigned to the place, among those where a
shorter string can start inside it, whose short string has the least hash.
Equal strings choose the same place within themselves, wherever they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from agora.llm.words import mixed

LENGTH = 100
CORE = 24
PLACES = LENGTH - CORE + 1

# Bytes handled at once; longer texts are taken in pieces.
PIECE = 1 << 20

_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_PLACE_BITS = np.uint64(24)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two strings in a row, or overlapping by a known length, from their hashes."""
    out = left * np.uint64(0x9E3779B97F4A7C15)
    out += right
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    return out


@dataclass
class Runs:
    """Strings that start in a row and chose the same place.

    For each run: the text, the first start in it, the number of strings, the
    hash of the short string at the place (``core``), the hash of all bytes
    that the run's strings cover (``name``), and the number of these bytes that
    lie before the place.
    """

    text: np.ndarray
    start: np.ndarray
    n: np.ndarray
    core: np.ndarray
    name: np.ndarray
    before: np.ndarray


def runs_in(texts: list[bytes]) -> Iterator[Runs]:
    """The runs of all texts, some texts or a piece of a text at a time."""
    held: list[tuple[int, int, bytes]] = []
    size = 0
    for i, text in enumerate(texts):
        for start in range(0, max(0, len(text) - LENGTH + 1), PIECE):
            piece = text[start : start + PIECE + LENGTH - 1]
            if size + len(piece) > PIECE and held:
                yield _runs(held)
                held, size = [], 0
            held.append((i, start, piece))
            size += len(piece)
    if held:
        yield _runs(held)


def _runs(pieces: list[tuple[int, int, bytes]]) -> Runs:
    data = np.frombuffer(b"".join(p for _, _, p in pieces), dtype=np.uint8)
    sizes = np.array([len(p) for _, _, p in pieces])
    ends = np.cumsum(sizes)
    h = _BYTES[data]
    for span in (1, 2, 4, 8):
        h = joined(h[:-span], h[span:])
    short = joined(h[:-8], h[8:])
    for span in (16, 32):
        h = joined(h[:-span], h[span:])
    least = (short >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(short), dtype=np.uint64)
    span = 1
    while 2 * span <= PLACES:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (PLACES - span)], least[PLACES - span :])
    place = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    # Strings must end within their piece.
    piece = np.repeat(np.arange(len(pieces)), sizes)[: len(place)]
    inside = np.arange(len(place)) + LENGTH <= ends[piece]
    change = np.concatenate([[True], (place[1:] != place[:-1]) | (piece[1:] != piece[:-1]) | (inside[1:] != inside[:-1])])
    first = np.flatnonzero(change)
    n = np.diff(np.append(first, len(place)))
    good = inside[first]
    first, n = first[good], n[good]
    covered = n + LENGTH - 1
    name = joined(joined(h[first], h[first + (covered - 64) // 2]), h[first + covered - 64] + covered.astype(np.uint64))
    of, offset = np.array([i for i, _, _ in pieces]), np.array([s for _, s, _ in pieces])
    at = piece[first]
    return Runs(of[at], first - (ends - sizes)[at] + offset[at], n, short[place[first]], name, place[first] - first)

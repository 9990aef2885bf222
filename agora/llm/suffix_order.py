"""Repeated strings among fragments of text, by induced suffix sorting.

Fragments of a group share a short string at a known place.  They arrive
sorted by the bytes from there on, as Spark's external sort merges them.  The
suffixes that start one byte earlier follow from these: they are ordered by
that byte first and by the order known so far second.  The common prefix of
two neighbours is one byte longer than the least common prefix between them
before.  Step by step this orders the suffixes at every start, without
comparing strings again.  Strings are equal where neighbours have a common
prefix of their whole length.
"""

from __future__ import annotations

import numpy as np


def repeated_starts(group: np.ndarray, fragments: list[bytes], before: np.ndarray, rank: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fragments and starts within them of strings that also start at the same distance from the place in a fragment of lower rank.

    ``fragments`` are sorted by ``group`` and by their bytes from ``before``
    on.  Fragments of equal rank do not make each other's strings repeats.
    """
    sizes = np.array([len(f) for f in fragments])
    data = np.frombuffer(b"".join(fragments), dtype=np.uint8)
    offsets = np.cumsum(sizes) - sizes
    order = np.arange(len(fragments))
    common = _common_prefixes(data, offsets + before, sizes - before, group)
    found = []
    for back in range(int(before.max()) + 1):
        if back:
            # Only fragments that reach further back go on; a gap keeps the least common prefix across it.
            stay = np.flatnonzero(before[order] >= back)
            byte = data[(offsets + before)[order[stay]] - back]
            turn = np.argsort(group[order[stay]] * 256 + byte, kind="stable")
            old = stay[turn]
            key = (group[order[stay]] * 256 + byte)[turn]
            near = np.zeros(len(old), dtype=np.int64)
            same = np.flatnonzero(key[1:] == key[:-1]) + 1
            if len(same):
                edges = np.stack([old[same - 1] + 1, old[same] + 1], axis=1).ravel()
                near[same] = 1 + np.minimum.reduceat(np.append(common, 0), edges)[::2]
            order, common = order[old], near
        if not len(order):
            break
        equal = common >= length
        if equal.any():
            first = np.flatnonzero(~equal)
            least = np.minimum.reduceat(rank[order], first)
            later = rank[order] > np.repeat(least, np.diff(np.append(first, len(order))))
            found.append(np.stack([order[later], before[order[later]] - back]))
    both = np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=np.int64)
    return both[0], both[1]


def _common_prefixes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each string of ``data`` with the one before it; 0 at the start of a group."""
    out = np.zeros(len(starts), dtype=np.int64)
    going = np.flatnonzero(group[1:] == group[:-1]) + 1
    while len(going):
        at = out[going]
        going = going[(at < sizes[going]) & (at < sizes[going - 1])]
        at = out[going]
        going = going[data[starts[going] + at] == data[starts[going - 1] + at]]
        out[going] += 1
    return out

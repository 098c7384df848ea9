"""Hashed word shingles of many texts at once, in numpy.

Words are runs of anything but ASCII white space, with A-Z lower-cased. All
texts of a batch lie in one byte array: word hashes come from running
polynomial sums over it, so the work is a few passes over the bytes, whatever
the words are. Hashes have 64 bits; equal shingles always agree, and different
ones practically never do.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BACK = pow(_BASE, -1, 2**64)
# Bytes hashed at a time: bounds the memory of the arrays below to about
# 30 times this number.
CHUNK_BYTES = 400_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers; a bijection with well-spread bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    if n:
        steps[0] = 1
    return np.multiply.accumulate(steps)


_UP = _powers(_BASE, CHUNK_BYTES + 1)
_DOWN = _powers(_BACK, CHUNK_BYTES + 1)


def word_hashes(data: np.ndarray, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word in an array of bytes. breaks: for
    each byte value, whether it separates words."""
    n = len(data)
    up = _UP if n <= CHUNK_BYTES else _powers(_BASE, n + 1)
    down = _DOWN if n <= CHUNK_BYTES else _powers(_BACK, n + 1)
    inside = np.zeros(n + 2, dtype=np.int8)
    inside[1:-1] = ~breaks[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data] + np.uint64(1)) * up[:n], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    return starts, mix(hashes + (ends - starts).astype(np.uint64))


def _combined(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` consecutive words."""
    count = max(0, len(words) - width + 1)
    total = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        total += words[k : k + count]
        total *= np.uint64(_BASE)
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorts in place (np.unique is several times
    slower on the short arrays of single texts)."""
    values.sort()
    fresh = np.empty(len(values), dtype=bool)
    fresh[:1] = True
    np.not_equal(values[1:], values[:-1], out=fresh[1:])
    return values[fresh]


def shingle_sets(texts: Sequence[str | None], size: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of `size`
    words. A text with fewer words has one shingle, all of its words; a null
    text or one without words has none."""
    at = 0
    while at < len(texts):
        chunk, held = [], 0
        while at < len(texts) and (not chunk or held < CHUNK_BYTES // 2):
            chunk.append((texts[at] or "").encode())
            held += len(chunk[-1]) + 1
            at += 1
        starts, hashes = word_hashes(np.frombuffer(b"\n".join(chunk), dtype=np.uint8))
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(c) + 1 for c in chunk]))
        runs = _combined(hashes, size)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= size:
                yield distinct(runs[a : b - size + 1])
            else:
                yield _combined(hashes[a:b], b - a) if b > a else np.empty(0, dtype=np.uint64)

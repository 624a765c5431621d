"""Word and shingle fingerprints of UTF-8 text, computed with array operations.

A word is a run of bytes other than space and 0x09-0x0D; A-Z counts as a-z.
Each word becomes one 64-bit value: equal words always agree, and different
words disagree except with the odds of a 64-bit hash collision.
"""

from __future__ import annotations

import hashlib

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Random 64-bit value per byte, the same in every process; upper case shares lower case's.
_BYTE = np.random.Generator(np.random.PCG64(20_11)).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]

# Words are fingerprinted in blocks of text up to this many bytes, so memory stays flat for long texts.
BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    steps = np.full(BLOCK + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_POWER = _powers(_BASE)
_INVERSE = _powers(pow(_BASE, -1, 2**64))


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit affects every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte offsets of the words of ``data``."""
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = _SPACE[np.frombuffer(data, dtype=np.uint8)]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[0::2], edges[1::2]


def word_hashes(data: bytes | None) -> np.ndarray:
    """One uint64 per word of ``data``, in order; none for missing or blank text."""
    if not data:
        return np.empty(0, dtype=np.uint64)
    starts, ends = word_spans(data)
    return span_hashes(data, starts, ends, _BYTE)


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One uint64 per span of ``data``; spans ascend and don't overlap.

    ``values`` gives every byte a random number; bytes that share one count as equal.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    codes = np.frombuffer(data, dtype=np.uint8)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = int(np.searchsorted(ends, base + BLOCK, side="right"))
        if j <= i:  # one span longer than a block
            span = values[codes[base : ends[i]]].tobytes()
            out[i] = int.from_bytes(hashlib.blake2b(span, digest_size=8).digest(), "little")
            i += 1
            continue
        block = values[codes[base : ends[j - 1]]]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(block * _POWER[: len(block)], out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = mix((sums[e] - sums[s]) * _INVERSE[s] + (e - s).astype(np.uint64))
        i = j
    return out


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """Fingerprints of every run of ``n`` consecutive words (none when there are fewer)."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    h = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        h = h * np.uint64(_BASE) + words[i : i + count]
    return mix(h + np.uint64(n))


def shingles(words: np.ndarray, n: int = 5) -> np.ndarray:
    """Sorted distinct ``n``-word shingles; a shorter text is one shingle, no words give none."""
    if len(words) == 0:
        return words
    return np.unique(windows(words, min(n, len(words))))

"""Suffix arrays of byte strings and the common prefixes of neighbours, with array operations."""

from __future__ import annotations

import numpy as np

# Bytes that are never part of UTF-8: one closes every string, the other ends the whole text and stands nowhere else.
CLOSE, END = 0xFF, 0xFE


def leading_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; numbers compare as the bytes do."""
    packed = np.concatenate([text, np.full(7, END, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        packed = (packed[:-step] << np.uint64(8 * step)) | packed[step:]
    return packed


def suffix_array(text: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. ``text`` closes with END; ``first`` is :func:`leading_bytes`.

    Larsson-Sadakane refinement: suffixes are grouped by their first eight bytes.
    Each round orders those of unfinished groups by the group that stands as many
    bytes further on as are sorted, which doubles them. Finished ones stay in place.
    """
    n = len(text)
    order = np.argsort(first, kind="stable")
    places = np.arange(n)
    keys, sorted_bytes = first[order], 8
    rank = np.empty(n + 1, dtype=np.int64)
    rank[n] = -1
    while True:
        new = np.ones(len(places), dtype=bool)
        new[1:] = keys[1:] != keys[:-1]
        # A group's number is the place of its first suffix.
        group = places[np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))]
        rank[order[places]] = group
        alone = new.copy()
        alone[:-1] &= new[1:]
        places, group = places[~alone], group[~alone]
        if not len(places):
            return order
        starts = order[places]
        keys = group * (n + 1) + rank[np.minimum(starts + sorted_bytes, n)] + 1
        by = np.argsort(keys, kind="stable")
        order[places], keys = starts[by], keys[by]
        sorted_bytes *= 2


def common_prefixes(text: np.ndarray, first: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Per place of the suffix array, the number of bytes that the suffix shares with the one before it.

    Kasai's rule in text order: where a suffix and its neighbour follow equal bytes, the
    position before had the same pair, so one byte less is shared. Only the others are compared.
    """
    n = len(text)
    neighbour = np.empty(n, dtype=np.int64)
    neighbour[order[0]] = -1
    neighbour[order[1:]] = order[:-1]
    position = np.arange(n)
    follows = (position > 0) & (neighbour > 0)
    follows[follows] = text[position[follows] - 1] == text[neighbour[follows] - 1]
    compared = np.flatnonzero(~follows)
    shared = np.zeros(n, dtype=np.int64)
    left = compared[neighbour[compared] >= 0]
    while len(left):
        at = shared[left]
        differ = first[left + at] ^ first[neighbour[left] + at]
        equal = np.full(len(left), 8)
        for bits in range(0, 64, 8):
            equal -= differ >= np.uint64(1 << bits)
        shared[left] += equal
        left = left[equal == 8]
    begin = np.maximum.accumulate(np.where(follows, 0, position))
    return (shared[begin] - (position - begin))[order]

"""Hashed word n-grams of many texts at once, in numpy.

Words are runs of anything but blanks (space, and tab to carriage return), with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text hashed at once; the arrays for them take some thirty times as much memory.
SLICE_BYTES = 2 << 20
_M = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly; equal numbers stay equal and different ones different."""
    x = (x ^ (x >> np.uint64(32))) * _M
    x = (x ^ (x >> np.uint64(29))) * _M
    return x ^ (x >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_BYTE[65:91] = _BYTE[97:123]


def slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``SLICE_BYTES`` together, one text at least."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, bounds): words of text ``i`` are ``bounds[i]`` to ``bounds[i + 1]``."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    blank = _BLANK[data]
    edge = np.ones(len(data), bool)
    edge[1:] = blank[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    edge[begins] = True
    starts = np.flatnonzero(edge & ~blank)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    # Blanks count as zero, so that a word's sum may run on to the next word's start.
    place = np.arange(len(data)) - np.repeat(
        np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]]))
    )
    powers = np.cumprod(np.full(int(place.max()) + 1, _STEP, np.uint64))
    values = np.where(blank, np.uint64(0), _BYTE[data] * powers[place])
    return mix(np.add.reduceat(values, starts)), np.searchsorted(starts, offsets)


def shingle_sets(offsets: np.ndarray, data: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """For each text its distinct ``n``-word shingles as sorted hashes. A text of fewer words is
    one shingle, a text without words has none."""
    for first, last in slices(offsets):
        part = offsets[first : last + 1]
        words, bounds = word_hashes(part - part[0], data[part[0] : part[-1]])
        grams = np.zeros(max(len(words) - n + 1, 0), np.uint64)
        for k in range(n):
            grams = grams * _STEP + words[k : k + len(grams)]
        grams = mix(grams)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= n:
                yield np.unique(grams[a : b - n + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for word in words[a:b]:
                    whole = whole * _STEP + word
                yield mix(np.array([whole], np.uint64))
            else:
                yield np.zeros(0, np.uint64)

"""Hashes of words and word shingles, computed on whole arrays of bytes."""

from __future__ import annotations

import re

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BLANK = re.compile(rb"[\x20\x09-\x0D]")
#: Texts are hashed in pieces of about this many bytes, cut between words, to bound memory.
PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.full(1 << 12, BASE, np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word, with A-Z as a-z; words are runs of characters other than ASCII white space."""
    data, found, at = (text or "").encode("utf-8", "surrogatepass").lower(), [], 0
    while at < len(data):
        cut = BLANK.search(data, at + PIECE)
        end = cut.end() if cut else len(data)
        found.append(hashed(np.frombuffer(data, np.uint8, end - at, at)))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def hashed(data: np.ndarray) -> np.ndarray:
    global POWERS
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    while sizes.max() > len(POWERS):
        POWERS = np.concatenate([POWERS, POWERS * POWERS[-1]])
    # The letters of all words without the space between, each times the power of its place in the word.
    letters = data[inside[1:-1].astype(bool)].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    return mixed(np.add.reduceat(letters * POWERS[place], first) + sizes.astype(np.uint64))


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words; of the whole text if it has fewer; none without words."""
    words = word_hashes(text)
    size = min(n, len(words))
    if not size:
        return words
    count, total = len(words) - size + 1, np.zeros(1, np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + words[i : i + count]
        total ^= total >> np.uint64(29)
    return np.unique(mixed(total + np.uint64(size)))

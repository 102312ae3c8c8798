"""Words and word shingles of a text as 64-bit hashes, computed on its UTF-8 bytes."""

from __future__ import annotations

import numpy as np

# Space and the control characters tab to carriage return.
BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * ODD)


def powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(count, ODD, np.uint64))


SHORT_POWERS = powers(256)


def word_hashes(text: bytes, breaks: np.ndarray = BLANKS) -> np.ndarray:
    """One hash per word, in order; A-Z count as a-z, bytes in ``breaks`` separate words."""
    if not text:
        return np.empty(0, np.uint64)
    data = LOWER[np.frombuffer(text, np.uint8)]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(breaks[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.empty(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    letters = data[inside[1:-1]]
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    longest = int(lengths.max())
    scale = SHORT_POWERS if longest <= len(SHORT_POWERS) else powers(longest)
    return mix(np.add.reduceat(BYTE_VALUES[letters] * scale[place], first))


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words.

    A text with fewer words is one shingle; one without words has none.
    """
    words = word_hashes(text or b"")
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    runs = np.zeros(count, np.uint64)
    for k in range(size):
        runs += words[k:k + count] * SHORT_POWERS[k]
    return np.unique(mix(runs))


def band_keys(hashes: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """MinHash keys of a set: two sets share each one with probability similarity ** rows."""
    turns = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)).astype(np.uint32)
    factor, shift = turns[::2, None] | np.uint32(1), turns[1::2, None]
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(least, (factor * short[None, at:at + 1024] + shift).min(axis=1), out=least)
    joined = (least.reshape(bands, rows).astype(np.uint64) * SHORT_POWERS[:rows]).sum(axis=1, dtype=np.uint64)
    return mix(joined + np.arange(bands, dtype=np.uint64) * ODD).view(np.int64)

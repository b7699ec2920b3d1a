"""Circulant MinHash signatures of word shingles.

A text's set holds its distinct five-word shingles.  One permutation scatters
the shingles over a circle of 2^32 places; a second one ranks the places.  Each
coordinate of the signature turns the circle one place further before it takes
the smallest rank, so two permutations give all coordinates.
"""

from __future__ import annotations

import math
import zlib

import numpy as np

SHINGLE_WORDS = 5
ROWS = 5  # coordinates in a band
MISSED = 1e-5  # how often, at most, two sets that are just similar enough may share no band
AT_ONCE = 2048  # shingles ranked together, so that the work stays in the processor's cache

_WORD_STEPS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
    dtype=np.uint64,
)


def bands_for(hundredths: int) -> int:
    """Number of bands that finds pairs from a similarity of ``hundredths`` on."""
    same_band = min(hundredths / 100, 0.99) ** ROWS
    return math.ceil(math.log(MISSED) / math.log1p(-same_band))


def word_hash(word: bytes) -> int:
    """64 bits of a word."""
    return zlib.crc32(word) << 32 | zlib.crc32(word[::-1], len(word) + 1)


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or "").encode().lower().split()


def mix64(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(word_hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct shingles, hashed to 64 bits; fewer than five words make one shingle."""
    n = len(word_hashes)
    if not n:
        return word_hashes
    span = min(n, SHINGLE_WORDS)
    total = np.full(n - span + 1, span, dtype=np.uint64)
    for k in range(span):
        total += mix64(word_hashes[k : n - span + 1 + k] + _WORD_STEPS[k])  * _WORD_STEPS[k]
    return np.unique(mix64(total))


def permute32(x: np.ndarray) -> np.ndarray:
    """A permutation of the numbers below 2^32, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signature(distinct: np.ndarray, bands: int) -> np.ndarray:
    """All coordinates of a set that is not empty."""
    turns = np.arange(bands * ROWS, dtype=np.uint32)[:, None]
    places = permute32((distinct >> np.uint64(16)).astype(np.uint32))
    smallest = np.full(len(turns), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(places), AT_ONCE):
        ranks = permute32(places[at : at + AT_ONCE] + turns)
        np.minimum(smallest, ranks.min(axis=1), out=smallest)
    return smallest


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    rows = coordinates.reshape(-1, ROWS).astype(np.uint64)
    keys = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for k in range(ROWS):
        keys = mix64(keys * np.uint64(31) + rows[:, k])
    return keys.view(np.int64)

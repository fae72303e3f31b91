"""Hashed words and shingles of whole text columns, in numpy.

A word is a run of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from feedscope.llm.common import text_bytes

PIECE = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
SHINGLE_WORDS = 5

_CODES = np.zeros(256, np.uint64)
for _first, _last, _shift in ((48, 57, 0), (65, 90, 32), (97, 122, 0), (128, 255, 0)):
    _CODES[_first:_last + 1] = np.arange(_first, _last + 1) + _shift


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scrambles 64-bit values so that all of their bits depend on all bits given."""
    x = (x + np.uint64(seed * 0x632BE59BD9B4E019 + 0x1234567 & (1 << 64) - 1)) * BASE
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(int(BASE), -1, 1 << 64)
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, p, np.uint64)]), dtype=np.uint64)
                 for p in (BASE, np.uint64(inverse)))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a buffer of texts, and the number of the first word of each text.

    The buffer is worked on in pieces that end between texts or between words, so memory beyond
    the hashes themselves does not grow with the length of a text.
    """
    hashes, places, a = [], [], 0
    up, down = _powers(min(PIECE, len(data)))
    while a < len(data):
        b = min(a + PIECE, len(data))
        if b < len(data):
            if (cut := int(offsets[np.searchsorted(offsets, b, "right") - 1])) > a:
                b = cut
            else:
                gaps = np.flatnonzero(_CODES[data[a:b]] == 0)
                if len(gaps):
                    b = a + int(gaps[-1]) + 1
        codes = _CODES[data[a:b]]
        inside = codes > 0
        edge = np.zeros(b - a + 1, bool)
        edge[offsets[np.searchsorted(offsets, a):np.searchsorted(offsets, b, "right")] - a] = True
        edge[0] = edge[-1] = True
        starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
        ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * up[:b - a], dtype=np.uint64)])
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        places.append(starts + a)
        a = b
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def hashed_texts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, word hashes, first word of each row) for runs of rows of about PIECE bytes."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE, "right")) - 1)
        end = min(end, len(column))
        yield row, end, *word_hashes(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def shingles(words: np.ndarray, firsts: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the shingle that begins at each place, and the first shingle of each text.

    A text of n words has n - size + 1 shingles; a shorter one, if it has words, has one of all.
    """
    counts = np.diff(firsts)
    kept = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    begins = np.concatenate([[0], np.cumsum(kept)])
    at = np.arange(begins[-1]) + np.repeat(firsts[:-1] - begins[:-1], kept)
    last = np.repeat(firsts[1:], kept)
    total = np.zeros(len(at), np.uint64)
    for j in range(size):
        place = at + j
        word = words[np.minimum(place, len(words) - 1)] if len(words) else total
        total = total * BASE + np.where(place < last, word, np.uint64(1))
    return mix(total, 1), begins

"""Hashes of words and word shingles, computed on whole Arrow batches.

Words are runs of bytes other than ASCII white space (space, tab to carriage
return); A to Z count as a to z.  Every hash is a 64-bit integer that depends
only on the bytes, so it is the same on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
WINDOW_BYTES = 1 << 18

_FOLD = np.arange(256, dtype=np.uint64) + np.uint64(1)
_FOLD[65:91] += np.uint64(32)
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a batch, and where each text begins and ends.

    A null text has no bytes.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends; no word reaches over the edge of a text.

    ``cuts`` marks bytes (by place) before which a word ends as well.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    gap = np.ones(len(data) + 1, dtype=bool)
    gap[1:-1] = ~(word[1:] & word[:-1])
    gap |= edge
    if cuts is not None:
        gap[:-1] |= cuts
    return np.flatnonzero(word & gap[:-1]), np.flatnonzero(word & gap[1:]) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word, from prefix sums over windows of whole words."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + WINDOW_BYTES, "right")))
        low, n = starts[i], int(ends[j - 1] - starts[i])
        size = WINDOW_BYTES
        while size < n:
            size *= 2
        prefix = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_FOLD[data[low:low + n]] * _powers(BASE, size)[:n], out=prefix[1:])
        at = starts[i:j] - low
        out[i:j] = (prefix[ends[i:j] - low] - prefix[at]) * _powers(BASE_INVERSE, size)[at]
        i = j
    return mix(out)


def shingles(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles of ``words`` words.

    A text with fewer words has one shingle, its whole sequence; a text
    without words, or null, has none.
    """
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets)
    hashed = word_hashes(data, starts, ends)
    first = np.searchsorted(starts, offsets)
    rolled = np.zeros(max(0, len(hashed) - words + 1), dtype=np.uint64)
    for k in range(words):
        rolled = mix(rolled + hashed[k:k + len(rolled)])
    for low, high in zip(first[:-1], first[1:]):
        if high - low >= words:
            yield np.unique(rolled[low:high - words + 1])
        elif high > low:
            whole = np.zeros(1, dtype=np.uint64)
            for k in range(low, high):
                whole = mix(whole + hashed[k:k + 1])
            yield whole
        else:
            yield np.zeros(0, dtype=np.uint64)


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text each, so that memory stays bounded."""
    length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(length)
    low = 0
    while low < len(length):
        before = ends[low] - length[low]
        high = max(low + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(low, high - low)
        low = high

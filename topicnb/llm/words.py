"""Vectorized word splitting and hashing over Arrow text columns.

Texts are handled as UTF-8 bytes, a bounded chunk of rows at a time. A word is a
maximal run of kept bytes; its 64-bit hash is a polynomial over per-byte random
values, so equal words hash equally wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
STEP = np.uint64(0xD6E8FEB86659FD93)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
EXACT_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
VALUES = EXACT_VALUES[LOWER]

#: Bytes of a word ended by white space, and of one ended by any ASCII character but letters and digits.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


class Words(NamedTuple):
    """Words of rows ``first`` to ``last`` of a column: row (from 0), byte span in ``data`` and hash of each.

    ``bounds`` holds the byte offset of each row in ``data``.
    """

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * STEP
    return h ^ (h >> np.uint64(29))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each row in them; a null is an empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


@lru_cache(maxsize=4)
def _powers(bits: int, base: np.uint64) -> np.ndarray:
    """Powers 0 to 2**bits - 1 of the base."""
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = VALUES) -> np.ndarray:
    """A hash for each span of bytes, the same for spans whose bytes have equal ``values``."""
    bits = max(20, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers(bits, BASE)[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(bits, INVERSE)[start])


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indexes ``start`` to ``start + count - 1`` of each list, one after another."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def row_chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """First and last row of consecutive chunks of at most ``size`` (of the offsets' unit), or of one row."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def split_words(texts: pa.Array, kept: np.ndarray) -> Iterator[Words]:
    """Split every text at the bytes that are not ``kept``; A-Z hash like a-z."""
    data, offsets = text_bytes(texts)
    for first, last in row_chunks(offsets):
        part = data[offsets[first] : offsets[last]]
        bounds = offsets[first : last + 1] - offsets[first]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = kept[part]
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edge = bounds[(bounds > 0) & (bounds < len(part))]
        begins[edge] = inside[edge + 1]
        ends[edge - 1] = inside[edge]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        yield Words(first, last, part, bounds, np.searchsorted(bounds, start, "right") - 1, start, end, span_hashes(part, start, end))


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one text, and the index of each run's first word."""
    count = len(words.hash) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = words.hash[:count].copy()
    for k in range(1, n):
        out *= BASE
        out += words.hash[k : k + count]
    at = np.flatnonzero(words.row[:count] == words.row[n - 1 :])
    return mix(out[at]), at

"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

Spark hands a task Arrow batches; the text column of a batch is one buffer of
UTF-8 bytes.  The functions here find and hash the words of such a buffer with
array operations, a few megabytes at a time, so that no Python object is made
per word and memory stays bounded by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD = 64

# ASCII letters in lower case; all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Digits, lower-case letters and every byte of a character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

# Everything but the six ASCII white-space characters.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[9:14] = NOT_BLANK[32] = False


class Words(NamedTuple):
    """Words of several texts: ``hashes[bounds[i]:bounds[i + 1]]`` are those of text ``i``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``start`` to ``end`` with their UTF-8 bytes and byte offsets, about ``limit`` bytes each.

    A null text counts as empty.  A text longer than ``limit`` comes alone and whole.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield start, end, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal and different ones differ."""
    h = h ^ (h >> np.uint64(32))
    h *= _MULTIPLIER
    h ^= h >> np.uint64(29)
    h *= _MULTIPLIER
    h ^= h >> np.uint64(32)
    return h


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, fold: bool = True) -> Words:
    """The maximal runs of ``word_bytes`` in each text, hashed; ``fold`` ignores the case of A-Z."""
    if fold:
        data = LOWER[data]
    inside = word_bytes[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[inner - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(_hash_spans(data, starts, ends), np.searchsorted(starts, offsets), starts, ends, data)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    hashes = mix((eight[starts] & masks[np.minimum(lengths, 8)]) ^ (lengths.astype(np.uint64) << np.uint64(56)))
    for at in range(8, _LONG_WORD, 8):
        more = np.flatnonzero(lengths > at)
        if not len(more):
            break
        hashes[more] = mix(hashes[more] * _MULTIPLIER + (eight[starts[more] + at] & masks[np.minimum(lengths[more] - at, 8)]))
    for i in np.flatnonzero(lengths > _LONG_WORD):
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]].tobytes())
    return hashes


def hash_of(word: str) -> int:
    """The hash that :func:`find_words` gives ``word``."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(_hash_spans(data, np.array([0]), np.array([len(data)]))[0])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and their bounds by text.

    A text with fewer words, but at least one, has one shingle of all its words.
    """
    w, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    n = max(0, len(w) - size + 1)
    h = np.zeros(n, np.uint64)
    for k in range(size):
        h = mix(h * _MULTIPLIER + w[k : k + n])
    room = np.repeat(bounds[1:], counts)[:n] - np.arange(n) >= size
    short = np.flatnonzero((counts > 0) & (counts < size))
    many = np.where(counts >= size, counts - size + 1, 0)
    many[short] = 1
    out_bounds = np.concatenate([[0], np.cumsum(many)])
    out = np.empty(out_bounds[-1], np.uint64)
    single = np.zeros(len(out), bool)
    single[out_bounds[short]] = True
    out[~single] = h[room]
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        there = counts[short] > k
        whole[there] = mix(whole[there] * _MULTIPLIER + w[bounds[short[there]] + k])
    out[single] = whole
    return out, out_bounds

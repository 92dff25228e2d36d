"""Document fingerprints that scale with the text.

A fingerprint keeps every hash of five consecutive words that lies below a
fixed fraction of the hash range; a text that has none below it keeps its least
hash.  Equal texts have equal fingerprints, those of several texts can be merged
into that of all, and since the fraction is the same for all, a short text can be found inside a
long one: the likeness of two texts is the part of the smaller fingerprint that
the other has too (0 to 1).

A text without words, or null, has an empty fingerprint; it is like another
such text (1) and unlike all others (0).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickfeatures.llm.words import ALPHANUMERIC, find_words, shingles, text_slices

SHINGLE_WORDS = 5
FRACTION = 0.25


def fingerprints(texts: pa.Array, fraction: float = FRACTION) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 32-bit hash of all that is kept, by text and then by hash."""
    kept = [np.zeros(0, np.uint64)]
    limit = np.uint64(fraction * 2**32)
    for start, end, data, offsets in text_slices(texts):
        hashes, bounds = shingles(find_words(data, offsets, ALPHANUMERIC), SHINGLE_WORDS)
        hashes >>= np.uint64(32)
        some = np.flatnonzero(np.diff(bounds))
        keep = hashes < limit
        row = np.repeat(np.arange(start, end, dtype=np.uint64), np.diff(bounds)) << np.uint64(32)
        least = np.minimum.reduceat(hashes, bounds[some]) if len(some) else hashes
        kept += [np.unique(np.concatenate([row[keep] | hashes[keep], (some + start).astype(np.uint64) << np.uint64(32) | least]))]
    both = np.concatenate(kept)
    return (both >> np.uint64(32)).astype(np.int64), both & np.uint64(0xFFFFFFFF)


def as_text(rows: np.ndarray, hashes: np.ndarray, count: int) -> list[str]:
    """Each fingerprint as a string of eight hexadecimal digits per hash."""
    digits = hashes.astype(">u4").tobytes().hex()
    ends = 8 * np.searchsorted(rows, np.arange(count + 1))
    return [digits[a:b] for a, b in zip(ends, ends[1:])]


def likenesses(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], count: int) -> np.ndarray:
    """Likeness of fingerprint ``i`` of ``a`` to fingerprint ``i`` of ``b``, for ``count`` texts."""
    size_a, size_b = np.bincount(a[0], minlength=count), np.bincount(b[0], minlength=count)
    keys = [(x[0].astype(np.uint64) << np.uint64(32)) | x[1] for x in (a, b)]
    shared = np.bincount(a[0][np.isin(*keys, assume_unique=True)], minlength=count)
    smaller = np.minimum(size_a, size_b)
    return np.where(smaller > 0, shared / np.maximum(smaller, 1), (size_a == size_b).astype(float))


def fingerprint(text: Column | str, fraction: float = FRACTION) -> Column:
    """The fingerprint of a text column, as a string of eight hexadecimal digits for each hash."""

    @F.arrow_udf("string")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(as_text(*fingerprints(texts, fraction), len(texts)), pa.string())

    return prints(text)


def _shared(one: str, other: str) -> float:
    a, b = (np.frombuffer(bytes.fromhex(f), ">u4") for f in (one, other))
    smaller = min(len(a), len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / smaller if smaller else float(len(a) == len(b))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Likeness of two fingerprint columns, from 0 to 1; null counts as empty."""

    @F.arrow_udf("double")
    def shared(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(map(_shared, left.fill_null("").to_pylist(), right.fill_null("").to_pylist()), pa.float64())

    return shared(a, b)


def merged(*fingerprints: Column | str, fraction: float = FRACTION) -> Column:
    """The fingerprint of several texts together, from the columns of theirs; null counts as empty.

    A least hash above the limit goes as soon as another text has a lower one.
    """

    @F.arrow_udf("string")
    def merge(*columns: pa.Array) -> pa.Array:
        out = []
        for row in zip(*(c.fill_null("").to_pylist() for c in columns)):
            hashes = np.unique(np.frombuffer(bytes.fromhex("".join(row)), ">u4"))
            below = hashes[hashes < fraction * 2**32]
            out.append((below if len(below) else hashes[:1]).tobytes().hex())
        return pa.array(out, pa.string())

    return merge(*fingerprints)

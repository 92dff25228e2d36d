"""Passages that repeat across documents, removed from all but the first.

A window is 13 consecutive words.  A word is removed when it lies in a window
whose words also stand in a document with a smaller key; windows are judged on
the documents as they came.

Windows are named by recompression.  In every round, runs of one symbol are
replaced by a name for the symbol and its number, and then pairs of neighbours
by a name for the pair.  A coin thrown for each symbol, the same everywhere,
decides which may stand on the left of a pair, so pairs never overlap.  Names
are 64-bit hashes, which makes them global without a dictionary.  Equal windows
are thus cut into equal symbols wherever they stand, except at their edges:
there a symbol may reach out of the window.  A window's name is made of the few
symbols at its edges and of the high-level symbols between them, so equal
windows have equal names, and a match of names is a match of words (unequal
windows share a name with a chance of about one in 2**60).

The names of all slices meet in one exchange, which tells for each whether a
document with a smaller key has it.  A null text has no words, and a null key
counts as greater than all others.  Repeated rows have equal keys, so neither
loses what it shares with the other.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickfeatures.llm.exchange import Questions, look_up, slice_documents
from tickfeatures.llm.words import NOT_BLANK, Words, find_words, mix, text_slices

WINDOW = 13
ROUNDS = 2

_B = np.uint64(0xD6E8FEB86659FD93)
_B_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


def window_names(words: Words, window: int = WINDOW, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the name of every window that lies in one text."""
    counts = np.diff(words.bounds)
    n = max(0, len(words.hashes) - window + 1)
    starts = np.flatnonzero(np.repeat(words.bounds[1:], counts)[:n] - np.arange(n) >= window)
    left, right = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    low, high = starts.copy(), starts + window
    symbols = words.hashes
    breaks = np.zeros(len(symbols) + 1, bool)
    breaks[words.bounds] = True
    for _ in range(rounds):
        # Runs of one symbol.
        first = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]])[: len(symbols)] | breaks[:-1])
        run = np.cumsum(np.bincount(first, minlength=len(symbols))) - 1
        length = np.diff(first, append=len(symbols))
        names = np.where(length > 1, mix(symbols[first] + length.astype(np.uint64)), symbols[first])
        # A window's outer runs may go on outside: they count as far as the window has them.
        some = low < high
        a = np.where(some, run[np.minimum(low, len(run) - 1)], 0)
        end = np.minimum(np.append(first, len(symbols))[a + 1], high)
        left = np.where(some, mix(left * _B + symbols[first[a]] + (end - low).astype(np.uint64)), left)
        low = np.where(some, end, low)
        some = low < high
        b = np.where(some, run[np.maximum(high, 1) - 1], 0)
        begin = np.maximum(first[b], low)
        right = np.where(some, mix(right * _B + symbols[first[b]] + (high - begin).astype(np.uint64)), right)
        a, b = np.where(some, a + 1, 0), np.where(some, b, 0)
        # Pairs: a symbol with heads takes the next one if that has tails.
        heads = (mix(names) & np.uint64(1)).astype(bool)
        breaks = breaks[np.append(first, len(symbols))]
        paired = np.zeros(len(names), bool)
        paired[1:] = heads[:-1] & ~heads[1:] & ~breaks[1:-1]
        # The outer symbols may be paired with one outside or in an outer run.
        loose = (a < b) & ~heads[np.minimum(a, len(names) - 1)]
        left = np.where(loose, mix(left * _B + names[np.minimum(a, len(names) - 1)]), left)
        a = a + loose
        loose = (a < b) & heads[np.maximum(b, 1) - 1]
        right = np.where(loose, mix(right * _B + names[np.maximum(b, 1) - 1]), right)
        b = b - loose
        kept = np.flatnonzero(~paired)
        symbol = np.cumsum(~paired) - 1
        symbols = names[kept]
        follows = np.append(paired, False)[kept + 1]
        symbols = np.where(follows, mix(symbols * _B + names[np.minimum(kept + 1, len(names) - 1)]), symbols)
        breaks = breaks[np.append(kept, len(names))]
        some = a < b
        low = np.where(some, symbol[np.minimum(a, len(names) - 1)], 0)
        high = np.where(some, symbol[np.maximum(b, 1) - 1] + 1, 0)
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(symbols), _B)]))
    inverse = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(symbols), _B_INVERSE)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(symbols * powers[:-1], dtype=np.uint64)])
    inner = (sums[high] - sums[low]) * inverse[low]
    return starts, mix(mix(mix(left) + right) * _B + inner + (high - low).astype(np.uint64))


def _read(documents: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, windows with their names, and the place of each name's first window."""
    (_, _, data, offsets), = text_slices(documents["text"], 1 << 60)
    words = find_words(data, offsets, NOT_BLANK, fold=False)
    starts, names = window_names(words)
    _, first = np.unique(names, return_index=True)
    return words, starts, names, np.sort(first)


def _keys(documents: pa.RecordBatch) -> np.ndarray:
    return documents["key"].fill_null(np.iinfo(np.int64).max >> 1).to_numpy(zero_copy_only=False).astype(np.int64)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", with_text: bool = True) -> DataFrame:
    """``(key, n_words, n_removed, kept_sha256, kept)`` per document; ``key`` must be a unique number.

    ``kept`` has the words that stay, joined by one space; ``with_text=False`` leaves it out.
    """
    kind = dict(docs.dtypes)[key]

    def ask(documents: pa.RecordBatch) -> Questions:
        words, starts, names, first = _read(documents)
        row = np.searchsorted(words.bounds, starts[first], "right") - 1
        return Questions(names[first], _keys(documents)[row])

    def answer(names: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """1 for each name that a smaller key has too."""
        _, name = np.unique(names, return_inverse=True)
        least = np.full(name.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, name, keys)
        return (keys > least[name]).astype(np.int64)

    def use(documents: pa.RecordBatch, given: np.ndarray) -> pa.RecordBatch:
        words, starts, names, first = _read(documents)
        row = np.searchsorted(words.bounds, starts, "right") - 1
        order = np.argsort(names[first])
        same = first[order][np.searchsorted(names[first][order], names)]
        known = np.zeros(len(names), bool)
        known[first] = given > 0
        keys = _keys(documents)
        repeated = known[same] | (keys[row] > keys[row[same]])
        cover = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(cover, starts[repeated], 1)
        np.add.at(cover, starts[repeated] + WINDOW, -1)
        kept = np.cumsum(cover)[:-1] == 0
        texts = []
        data = words.data.tobytes()
        for a, b in zip(words.bounds, words.bounds[1:]):
            own = np.flatnonzero(kept[a:b]) + a
            texts.append(b" ".join([data[s:e] for s, e in zip(words.starts[own].tolist(), words.ends[own].tolist())]))
        counts = np.diff(words.bounds)
        removed = np.diff(np.concatenate([[0], np.cumsum(~kept)])[words.bounds])
        columns = [
            documents["key"], pa.array(counts), pa.array(removed), pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
        ]
        names_out = [key, "n_words", "n_removed", "kept_sha256"]
        if with_text:
            columns.append(pa.array(texts, pa.binary()).cast(pa.string()))
            names_out.append("kept")
        return pa.RecordBatch.from_arrays(columns, names_out)

    schema = f"`{key}` {kind}, n_words bigint, n_removed bigint, kept_sha256 string" + ", kept string" * with_text
    return look_up(slice_documents(docs, key, text), ask, answer, use, schema)

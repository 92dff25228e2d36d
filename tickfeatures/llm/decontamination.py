"""Benchmark items that leaked into documents, whole or edited.

An item counts as leaked when its words stand in a document with at most a
fifth of them inserted, deleted or replaced (letter case and punctuation do not
matter).  Comparing every item with every place would be hopeless, so places
are found by hashing:

* Documents and items are read in windows of about a third to two thirds of an
  item, so that several windows of an edited item can still match.
* A random walk embeds each window: at every step it shows the current word,
  and that word's hash tells whether to move on.  After an edit two walks soon
  fall in step again, so a small edit distance becomes a small Hamming distance.
* A key is made of four steps of the walk, sampled at random.  Windows with
  the key of an item's window are candidates; runs with other walks and samples
  repeat this until nearly every leak has met its item.
* Candidates are verified by their exact edit distance.

Items travel to the tasks in blocks of bounded size, so a benchmark of any size
can be searched for; every block costs one job over the documents.  In items
of fewer than eight words one edit can change what is asked, so these are looked
up as they stand.  Null texts and items without words are left out.

In scripts written without spaces, such as Chinese and Japanese, every character
counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfeatures.llm.words import ALPHANUMERIC, Words, find_words, mix, text_slices
from tickfeatures.session import materialize

MAX_EDITED = 0.2
RUNS = 10
SAMPLED = 4
APART = 3  # least number of steps between samples; a walk may show one word several times

# From how many words on an item is read in which window, and how far apart the windows of documents begin.
WINDOWS = ((8, 4, 1), (11, 5, 1), (15, 8, 2), (20, 8, 4), (27, 16, 4), (51, 32, 4))
LEAST_WALK = 16  # steps, of which about half move on a word
BLOCK_WORDS = 200_000
FILTER_BITS = 18

_FIRST = np.uint64(64 - FILTER_BITS)

# Characters of three bytes in UTF-8: those that are a word each, and the punctuation among them.
_ALONE, _MARK = 1, 2
_KINDS = np.zeros(1 << 16, np.uint8)
for _first, _last in ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F)):
    _KINDS[_first : _last + 1] = _ALONE
for _first, _last in ((0x3000, 0x3004), (0x3008, 0x303F), (0x30FB, 0x30FB), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)):
    _KINDS[_first : _last + 1] = _MARK
_KINDS[0x3005:0x3008] = _ALONE


class Keys(NamedTuple):
    """The keys of one run and window length: where the items' windows with that key begin."""

    window: int
    stride: int
    seed: int
    steps: np.ndarray
    passes: list[np.ndarray]
    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray


class Index(NamedTuple):
    """``short`` has the items too short for windows: by number of words, their sorted hashes and the items."""

    ids: list[Any]
    words: list[np.ndarray]
    runs: list[Keys]
    short: list[tuple[int, np.ndarray, np.ndarray]]


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of each text; a character of a script without spaces is a word."""
    lead = np.flatnonzero(data[:-2] >= 0xE0)
    lead = lead[data[lead] < 0xF0]
    code = ((data[lead] & 15).astype(np.int64) << 12) | ((data[lead + 1] & 63).astype(np.int64) << 6) | (data[lead + 2] & 63)
    kind = _KINDS[code]
    if kind.any():
        data = data.copy()
        marks = lead[kind == _MARK]
        for k in range(3):
            data[marks + k] = 32
        alone = lead[kind == _ALONE]
        blanks = np.union1d(alone, alone + 3)
        data, offsets = np.insert(data, blanks, 32), offsets + np.searchsorted(blanks, offsets)
    return find_words(data, offsets, ALPHANUMERIC)


def _word_lists(texts: list[str | None]) -> list[np.ndarray]:
    out = []
    for _, _, data, offsets in text_slices(pa.array(texts, pa.string())):
        words = split_words(data, offsets)
        out += [words.hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
    return out


def sampled_keys(
    words: np.ndarray, starts: np.ndarray, window: int, seed: int, steps: np.ndarray, passes: list[np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Walk through ``window`` words from each start and combine those at the sampled steps into a key.

    ``passes`` drops starts as soon as no item has the part of the key read so
    far.  Returns the starts that are left, their keys and the partial keys.
    """
    moves = np.append(mix(words ^ np.uint64(seed)), np.zeros(2 * window, np.uint64))
    at, key, parts, step = starts.copy(), np.zeros(len(starts), np.uint64), [], 0
    for k, sampled in enumerate(steps):
        for step in range(step, sampled):
            at += ((moves[at] >> np.uint64(step)) & np.uint64(1)).view(np.int64)
        step = sampled
        key = mix(key + words[np.minimum(at, starts + window - 1)])
        if passes is None:
            parts.append(key)
        else:
            left = np.flatnonzero(passes[k][key >> _FIRST])
            starts, at, key = starts[left], at[left], key[left]
    return starts, key, parts


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words."""
    n = max(0, len(words) - size + 1)
    h = np.zeros(n, np.uint64)
    for k in range(size):
        h = mix(h + words[k : k + n])
    return h


def build_index(items: list[tuple[Any, str]], runs: int = RUNS) -> Index:
    """The index of one block of ``(id, text)`` items."""
    lists = _word_lists([text for _, text in items])
    flat = np.concatenate([np.zeros(0, np.uint64), *lists])
    begins = np.cumsum([0, *(len(x) for x in lists)])
    random = np.random.default_rng(7)
    made = []
    for (least, window, stride), (longer, *_) in zip(WINDOWS, [*WINDOWS[1:], (1 << 60,)]):
        chosen = [i for i, x in enumerate(lists) if least <= len(x) < longer]
        places = [(i, o) for i in chosen for o in range(len(lists[i]) - window + 1)]
        if not places:
            continue
        item, offset = np.array(places).T
        for _ in range(runs):
            seed = int(random.integers(1 << 62))
            length = max(window, LEAST_WALK) - (SAMPLED - 1) * (APART - 1)
            steps = np.sort(random.choice(length, SAMPLED, replace=False)) + (APART - 1) * np.arange(SAMPLED)
            _, key, parts = sampled_keys(flat, begins[item] + offset, window, seed, steps)
            passes = []
            for part in parts:
                passes.append(np.zeros(1 << FILTER_BITS, bool))
                passes[-1][part >> _FIRST] = True
            order = np.argsort(key)
            made.append(Keys(window, stride, seed, steps, passes, key[order], item[order], offset[order]))
    short = []
    for size in range(1, WINDOWS[0][0]):
        chosen = np.array([i for i, x in enumerate(lists) if len(x) == size], np.int64)
        if len(chosen):
            key = np.concatenate([run_hashes(lists[i], size) for i in chosen])
            order = np.argsort(key)
            short.append((size, key[order], chosen[order]))
    return Index([i for i, _ in items], lists, made, short)


def edit_distance(item: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """Least number of edits that turn ``item`` into some part of ``region``, and where that part ends."""
    places = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for n, word in enumerate(item, 1):
        changed = np.minimum(row[:-1] + (region != word), row[1:] + 1)
        row = np.minimum.accumulate(np.concatenate([[n], changed]) - places) + places
    return int(row.min()), int(row.argmin())


def words_shared(item: np.ndarray, region: np.ndarray) -> int:
    """How many words of ``item`` occur in ``region``; short ones are compared directly, without sorting."""
    if len(item) * len(region) > 1 << 16:
        return int(np.isin(item, region).sum())
    return int((item[:, None] == region).any(axis=1).sum())


def entries_of(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place in the sorted ``keys`` that equals one of ``wanted``, and which one."""
    low, high = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
    many = high - low
    return np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum()), np.repeat(np.arange(len(wanted)), many)


def verbatim_leaks(words: np.ndarray, bounds: np.ndarray, index: Index) -> dict:
    """The first place of every short item in each text, as :func:`find_leaks` gives it."""
    leaks: dict = {}
    for size, keys, items in index.short:
        hashes = run_hashes(words, size)
        known = np.zeros(1 << FILTER_BITS, bool)
        known[keys >> _FIRST] = True
        at = np.flatnonzero(known[hashes >> _FIRST])
        row = np.searchsorted(bounds, at, "right") - 1
        inside = at + size <= bounds[row + 1]
        at, row = at[inside], row[inside]
        entry, which = entries_of(keys, hashes[at])
        pairs, first = np.unique(np.stack([row[which], items[entry]], axis=1), axis=0, return_index=True)
        for (r, item), start in zip(pairs.tolist(), (at - bounds[row])[which[first]].tolist()):
            leaks[r, item] = (0, start, start + size)
    return leaks


def find_leaks(words: np.ndarray, bounds: np.ndarray, index: Index, max_edited: float = MAX_EDITED) -> dict:
    """``(row, item) -> (distance, first word, end)`` for all texts of a slice."""
    counts = np.diff(bounds)
    found, starts, read = [], np.zeros(0, np.int64), None
    for run in index.runs:
        if read != (run.window, run.stride):
            read = run.window, run.stride
            windows = np.maximum(0, (counts - run.window) // run.stride + 1)
            starts = np.repeat(bounds[:-1] - run.stride * (np.cumsum(windows) - windows), windows)
            starts += run.stride * np.arange(len(starts))
        at, key, _ = sampled_keys(words, starts, run.window, run.seed, run.steps, run.passes)
        entry, which = entries_of(run.keys, key)
        at = at[which]
        row = np.searchsorted(bounds, at, "right") - 1
        found.append(np.stack([row, run.items[entry], at - run.offsets[entry]], axis=1))
    leaks = verbatim_leaks(words, bounds, index)
    checked: dict = {}
    for row, item, start in np.unique(np.concatenate([np.zeros((0, 3), np.int64), *found]), axis=0).tolist():
        own = index.words[item]
        allowed = int(max_edited * len(own))
        if leaks.get((row, item), (1,))[0] == 0 or start <= checked.get((row, item), -1):
            continue
        first, end = max(start - allowed, bounds[row]), min(start + len(own) + 2 * allowed, bounds[row + 1])
        checked[row, item] = start + allowed // 2
        region = words[first:end]
        if words_shared(own, region) < len(own) - allowed:
            continue
        distance, stop = edit_distance(own, region)
        if distance <= allowed and distance < leaks.get((row, item), (len(own),))[0]:
            back = edit_distance(own[::-1], region[:stop][::-1])[1]
            leaks[row, item] = (distance, first + stop - back - bounds[row], first + stop - bounds[row])
    return leaks


def leaked_items(text: Column | str, index: Index, id_type: str = "bigint", max_edited: float = MAX_EDITED) -> Column:
    """The items of ``index`` found in a text column, as ``(item, edits, first_word, end_word)``; empty for null."""
    arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    kind = pa.list_(pa.struct([("item", arrow), ("edits", pa.int32()), ("first_word", pa.int64()), ("end_word", pa.int64())]))

    @F.arrow_udf(f"array<struct<item:{id_type},edits:int,first_word:bigint,end_word:bigint>>")
    def found(texts: pa.Array) -> pa.Array:
        out: list[list] = [[] for _ in range(len(texts))]
        for start, _, data, offsets in text_slices(texts):
            words = split_words(data, offsets)
            for (row, item), place in find_leaks(words.hashes, words.bounds, index, max_edited).items():
                out[start + row].append((index.ids[item], *map(int, place)))
        return pa.array(out, kind)

    return found(text)


def item_blocks(items: DataFrame, key: str, text: str, block_words: int = BLOCK_WORDS) -> Iterator[Index]:
    """Indexes of the items, block by block; an item is counted by its length in bytes."""
    block, size = [], 0
    for row in items.select(key, text).where(F.col(text).isNotNull()).distinct().toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1].encode()) // 5 + 1
        if size >= block_words:
            yield build_index(block)
            block, size = [], 0
    yield build_index(block)


def _with_next(blocks: Iterator[Index]) -> Iterator[tuple[Index, bool]]:
    """Each block and whether another follows."""
    block = next(blocks, None)
    while block is not None:
        following = next(blocks, None)
        yield block, following is not None
        block = following


def benchmark_leaks(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per document and leaked item: the edits, and the words of the document it takes up."""
    kind = dict(items.dtypes)[item_key]
    found = None
    for index, more in _with_next(item_blocks(items, item_key, item_text)):
        leaks = docs.select(key, F.inline(leaked_items(text, index, kind))).withColumnRenamed("item", item_key)
        # Of several blocks, each is searched for in a job of its own, so that one index is held at a time.
        leaks = materialize(leaks) if more or found is not None else leaks
        found = leaks if found is None else found.unionByName(leaks)
    return found


def without_leaks(
    docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The documents that hold no item; all their columns stay."""
    kind = dict(items.dtypes)[item_key]
    for index, more in _with_next(item_blocks(items, item_key, item_text)):
        docs = docs.where(F.size(leaked_items(text, index, kind)) == 0)
        docs = materialize(docs) if more else docs
    return docs

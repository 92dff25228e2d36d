"""Fluency of documents under a trigram language model of the whole corpus.

A word is scored by stupid backoff: the relative frequency of its trigram among
those that begin with the same two words; if the trigram is not known, 0.4 times
the same for the pair, and else 0.16 times the word's own frequency.  A run of
words is known when the corpus has it at least twice, since once is the scored
place itself.

The counts cover all documents.  Every slice of the corpus sends each of its
distinct word runs once, with its number; runs are dealt out by hash, summed,
and the totals return to the slice, where each document's scores are added up.
Names have 48 bits, so that one run in millions may be counted with another.

Letter case and punctuation do not matter.  A document without words, or null,
has no score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickfeatures.llm.exchange import Questions, look_up, slice_documents
from tickfeatures.llm.words import ALPHANUMERIC, find_words, mix, text_slices

BACKOFF = 0.4
KNOWN = 2
SLICE_BYTES = 8 << 20

_M = np.uint64(0x9E3779B97F4A7C15)
_SHORTEN = np.uint64(16)
_ALL_WORDS = np.uint64(0)


def word_runs(documents: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of the texts' words, and at each word the names of the runs of one, two and three words that end there.

    A run that would begin before its text has the name 0.
    """
    (_, _, data, offsets), = text_slices(documents["text"], 1 << 60)
    words = find_words(data, offsets, ALPHANUMERIC)
    bounds, one = words.bounds, mix(words.hashes + np.uint64(1))
    del words, data
    two, three = np.zeros_like(one), np.zeros_like(one)
    two[1:] = mix(one[:-1] * _M + one[1:])
    three[2:] = mix(two[1:-1] * _M + one[2:])
    first = bounds[:-1][np.diff(bounds) > 0]
    two[first] = three[first] = 0
    three[np.minimum(first + 1, len(one) - 1)] = 0
    for names in (one, two, three):
        names >>= _SHORTEN
        names <<= _SHORTEN
    return bounds, one, two, three


def distinct_names(runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The names in rising order, and how often each stands in ``runs``; the name 0 counts all words."""
    names = np.concatenate([*runs, [_ALL_WORDS]])
    names.sort()
    first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    counts = np.diff(first, append=len(names))
    counts[0] = len(runs[0])
    return names[first], counts


def totals_in_place(runs: list[np.ndarray], totals: np.ndarray) -> np.ndarray:
    """The total of every name in ``runs``, one after the other, from those of the distinct names; 0 for the name 0."""
    names = np.concatenate([*runs, [_ALL_WORDS]])
    order = np.argsort(names)
    names = names[order]
    number = np.cumsum(np.concatenate([[0], names[1:] != names[:-1]]), dtype=np.int32)
    out = np.empty(len(names), np.int64)
    out[order] = np.where(names > 0, totals[number], 0)
    return out[:-1]


def document_scores(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_words, log_score, mean_log_score)``: the sum and the mean of the words' natural log scores."""
    kind = dict(docs.dtypes)[key]

    def ask(documents: pa.RecordBatch) -> Questions:
        _, *runs = word_runs(documents)
        return Questions(*distinct_names(runs))

    def answer(names: np.ndarray, counts: np.ndarray) -> np.ndarray:
        _, name = np.unique(names, return_inverse=True)
        return np.bincount(name, counts)[name].astype(np.int64)

    def use(documents: pa.RecordBatch, totals: np.ndarray) -> pa.RecordBatch:
        bounds, *runs = word_runs(documents)
        one, two, three = np.split(totals_in_place(runs, totals), 3)
        before = [np.concatenate([[0], c[:-1]]) for c in (one, two)]
        with np.errstate(divide="ignore", invalid="ignore"):
            score = np.where(
                three >= KNOWN, three / before[1],
                np.where(two >= KNOWN, BACKOFF * two / before[0], BACKOFF**2 * one / totals[0]),
            )
            first = bounds[:-1][np.diff(bounds) > 0]
            score[first] = one[first] / totals[0]
            second = first[np.diff(bounds)[np.diff(bounds) > 0] > 1] + 1
            score[second] = np.where(two[second] >= KNOWN, two[second] / before[0][second], BACKOFF * one[second] / totals[0])
        sums = np.concatenate([[0], np.cumsum(np.log(score))])[bounds]
        counts = np.diff(bounds)
        log_score = pa.array(np.diff(sums), mask=counts == 0)
        return pa.RecordBatch.from_arrays(
            [documents["key"], pa.array(counts), log_score, pa.array(np.diff(sums) / np.maximum(counts, 1), mask=counts == 0)],
            [key, "n_words", "log_score", "mean_log_score"],
        )

    schema = f"`{key}` {kind}, n_words bigint, log_score double, mean_log_score double"
    return look_up(slice_documents(docs, key, text, SLICE_BYTES), ask, answer, use, schema, rising=True)

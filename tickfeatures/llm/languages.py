"""Language of documents from a linear-chain conditional random field over words.

Every word gets a label, so a text that switches languages is read as such.
A word's features are its identity (lexicon), its first and last three bytes
(affixes) and its byte trigrams; learned transitions carry the context.
Forward-backward gives each word's label probabilities, and a document's
language is the one with the highest mean over all its words.

The model is fitted on a bounded sample of labelled documents: one passage from
a hashed place of each.  Passages of different documents are joined in pairs,
which shows the model how languages switch.

A text that is null or has no letter is ``und`` with score 0; so is every text
if there was nothing to learn from.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfeatures.llm.words import ALPHANUMERIC, Words, find_words, mix, text_slices

UNDETERMINED = "und"

SAMPLE_DOCUMENTS = 3000
PASSAGE_CHARS = 250
FEATURE_BITS = 17
ROUNDS = 30
RATE = 0.3

# Texts read at a time; the probabilities of their words take about fifty times as much memory.
SLICE_BYTES = 1 << 20

# Long texts are read in windows of words, each with some words of context on both sides.
WINDOW = 256
CONTEXT = 24

LETTERS = ALPHANUMERIC.copy()
LETTERS[48:58] = False

PREFIX, SUFFIX, LEXICON = (np.uint64(k << 60) for k in (1, 2, 3))


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # feature x language
    transitions: np.ndarray  # language x language


def word_features(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the chosen words, one after the other, and where each word's begin."""
    lengths = words.ends[which] - words.starts[which]
    at = np.concatenate([[0], np.cumsum(lengths + 1)]) + 1
    # The words again, each followed by a blank, which marks where words begin and end.
    source = np.repeat(words.starts[which] - at[:-1], lengths + 1) + np.arange(1, at[-1])
    text = np.full(at[-1] + 8, 32, np.uint8)
    text[1 : at[-1]] = words.data[np.minimum(source, len(words.data) - 1)]
    text[at[1:] - 1] = 32
    eight = np.ndarray(at[-1], "<u8", text, strides=(1,))
    three = np.uint64(0xFFFFFF)
    first = np.concatenate([[0], np.cumsum(lengths + 3)])
    out = np.empty(first[-1], np.uint64)
    own = np.ones(first[-1], bool)
    for k in range(3):
        own[first[:-1] + k] = False
    out[first[:-1]] = words.hashes[which] ^ LEXICON
    out[first[:-1] + 1] = (eight[at[:-1]] & three) ^ PREFIX
    out[first[:-1] + 2] = (eight[np.maximum(at[1:] - 4, at[:-1] - 1)] & three) ^ SUFFIX
    trigram = np.ones(at[-1] - 1, bool)
    trigram[at[1:] - 2] = False
    out[own] = eight[: at[-1] - 1][trigram] & three
    return (mix(out) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), first


def word_scores(weights: np.ndarray, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the features' weights, for each word and language."""
    if len(first) == 1:
        return np.zeros((0, weights.shape[1]))
    return np.add.reduceat(weights[features], first[:-1], axis=0)


def forward_backward(
    scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Label probabilities of many chains at once, and the expected number of each transition.

    ``lengths`` must not rise from chain to chain.  Entry ``t`` of the list has
    the probabilities at position ``t`` of the chains that are that long.
    """
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), "left")
    move = np.exp(transitions)
    potentials, forward = [], []
    for t in range(steps):
        e = scores[starts[: active[t]] + t]
        e = np.exp(e - e.max(axis=1, keepdims=True))
        a = e if t == 0 else (forward[-1][: active[t]] @ move) * e
        potentials.append(e)
        forward.append(a / a.sum(axis=1, keepdims=True))
    pairs = np.zeros_like(move)
    after = np.ones((0, move.shape[0]))
    out = forward
    for t in range(steps - 1, -1, -1):
        behind = np.ones((active[t], move.shape[0]))
        if t + 1 < steps:
            ahead = potentials[t + 1] * after
            behind[: active[t + 1]] = ahead @ move.T
            before = forward[t][: active[t + 1]]
            total = (before * behind[: active[t + 1]]).sum(axis=1, keepdims=True)
            pairs += ((before / total).T @ ahead) * move
        behind /= behind.sum(axis=1, keepdims=True)
        p = forward[t] * behind
        out[t] = p / p.sum(axis=1, keepdims=True)
        after = behind
    return out, pairs


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
        sample_documents: int = SAMPLE_DOCUMENTS) -> Model:
    """Learn from at most ``sample_documents`` labelled documents, those with the least hashes of their key.

    All but about twice that number are left out by a bound on the hash before they are ordered.
    """
    labelled = docs.where(F.col(lang).isNotNull())
    share = min(1.0, 2 * sample_documents / max(1, labelled.count()))
    length = F.length(text)
    start = F.pmod(F.xxhash64(F.lit("passage"), key), F.greatest(F.lit(1), length - PASSAGE_CHARS)) + 1
    sample = (
        labelled.where(F.xxhash64(key) <= int(-(2**63) + share * (2**64 - 1025)))
        .where(F.col(text).isNotNull())
        .select(F.xxhash64(key).alias("_order"), F.col(key).alias("_key"), F.col(lang).alias("lang"),
                F.substring(F.col(text), start, F.lit(PASSAGE_CHARS)).alias("text"))
        .orderBy("_order", "_key")
        .limit(sample_documents)
        .toPandas()
    )
    languages = sorted(sample["lang"].unique())
    weights = np.zeros((1 << FEATURE_BITS, len(languages)), np.float32)
    transitions = np.zeros((len(languages), len(languages)))
    column = pc.utf8_lower(pa.array(sample["text"], pa.string()))
    (_, _, data, offsets), *_ = [*text_slices(column, 1 << 40), (0, 0, np.zeros(0, np.uint8), np.zeros(1, np.int64))]
    words = find_words(data, offsets, LETTERS)
    if not len(words.hashes):
        return Model([], weights, transitions)
    labels = np.repeat(np.searchsorted(languages, sample["lang"]), np.diff(words.bounds))
    ends = words.bounds[2::2] if len(sample) % 2 == 0 else np.append(words.bounds[2::2], words.bounds[-1])
    starts = words.bounds[: -1 : 2]
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    starts, lengths = starts[lengths > 0], lengths[lengths > 0]

    _, which, word = np.unique(words.hashes, return_index=True, return_inverse=True)
    features, first = word_features(words, which)
    owner = np.repeat(np.arange(len(which)), np.diff(first))
    onehot = np.eye(len(languages))[labels]
    inside = np.ones(len(labels), bool)
    inside[starts] = False
    later = np.flatnonzero(inside)
    seen = np.zeros_like(transitions)
    np.add.at(seen, (labels[later - 1], labels[later]), 1)
    steps = np.full(weights.shape, 1e-6, np.float32)
    transition_steps = np.full(transitions.shape, 1e-6)
    for _ in range(ROUNDS):
        probabilities = np.empty_like(onehot)
        by_step, pairs = forward_backward(word_scores(weights, features, first)[word], starts, lengths, transitions)
        for t, p in enumerate(by_step):
            probabilities[starts[: len(p)] + t] = p
        wrong = onehot - probabilities
        for k in range(len(languages)):
            by_word = np.bincount(word, wrong[:, k], len(which))
            slope = np.bincount(features, by_word[owner], len(weights)) - 0.01 * weights[:, k]
            steps[:, k] += slope**2
            weights[:, k] += RATE * slope / np.sqrt(steps[:, k])
        slope = seen - pairs - 0.01 * transitions
        transition_steps += slope**2
        transitions += RATE * slope / np.sqrt(transition_steps)
    return Model(languages, weights, transitions)


def language_shares(model: Model, words: Words) -> np.ndarray:
    """Mean label probabilities over all words of each text; zeros for a text without words."""
    counts = np.diff(words.bounds)
    _, which, word = np.unique(words.hashes, return_index=True, return_inverse=True)
    scores = word_scores(model.weights, *word_features(words, which))[word]
    windows = -(-counts // WINDOW)
    row = np.repeat(np.arange(len(counts)), windows)
    number = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    core = words.bounds[row] + number * WINDOW
    core_end = np.minimum(core + WINDOW, words.bounds[row + 1])
    start = np.maximum(core - CONTEXT, words.bounds[row])
    length = np.minimum(core_end + CONTEXT, words.bounds[row + 1]) - start
    order = np.argsort(-length, kind="stable")
    row, core, core_end, start, length = (x[order] for x in (row, core, core_end, start, length))
    sums = np.zeros((len(row), len(model.languages)))
    for t, p in enumerate(forward_backward(scores, start, length, model.transitions)[0]):
        at = start[: len(p)] + t
        sums[: len(p)] += p * ((at >= core[: len(p)]) & (at < core_end[: len(p)]))[:, None]
    shares = np.stack([np.bincount(row, s, len(counts)) for s in sums.T], axis=1)
    return shares / np.maximum(counts, 1)[:, None]


def identify(text: Column | str, model: Model) -> Column:
    """``(lang, score, shares)`` of a text column; ``shares`` has the part of each language in the words."""

    @F.arrow_udf("lang string, score double, shares map<string, double>")
    def identified(texts: pa.Array) -> pa.Array:
        lang, score, shares = [], [], []
        for start, end, data, offsets in text_slices(pc.utf8_lower(texts), SLICE_BYTES):
            words = find_words(data, offsets, LETTERS)
            none = np.diff(words.bounds) == 0
            ascii_letters = np.concatenate([[0], np.cumsum((words.data >= 97) & (words.data <= 122))])
            for i in np.flatnonzero(~none & (np.diff(ascii_letters[offsets]) == 0)):
                none[i] = not any(c.isalpha() for c in texts[start + i].as_py())
            if not model.languages:
                none[:] = True
            part = language_shares(model, words) if model.languages else np.zeros((end - start, 1))
            best = part.argmax(axis=1)
            lang += [UNDETERMINED if no else model.languages[b] for no, b in zip(none, best)]
            score += np.where(none, 0.0, np.clip(part.max(axis=1), 0, 1)).tolist()
            shares += [[] if no else list(zip(model.languages, p)) for no, p in zip(none, part.tolist())]
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(shares, pa.map_(pa.string(), pa.float64()))],
            ["lang", "score", "shares"],
        )

    return identified(text)

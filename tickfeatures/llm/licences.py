"""Licence notices in text: short phrases, and blocks that contain a known notice.

A phrase such as "mit license" counts where its words stand in a row.  Longer
notices are often reworded or broken up, so they are matched as sets: a block
of text has a notice when it holds at least 80 % of the notice's distinct
words.  The join is exact but compares few blocks:

* words are ordered by how often they occur in all documents, rarest first;
* to reach the threshold a block must share one of the notice's rarest words
  (prefix filter), have enough words itself (length filter), and the first
  shared word must leave enough of the notice behind it (position filter).

A block is a run of twice as many words as the notice has; blocks start at
every notice length, so a notice is never cut.  Related licences have nearly the
same notice: where blocks overlap, the notice counts that is held most fully, and
of two that are held alike the longer one.  Words are runs of ASCII letters,
digits and characters beyond ASCII; the case of A-Z does not matter.  A null
text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfeatures.llm.words import ALPHANUMERIC, Words, find_words, hash_of, text_slices

CONTAINMENT = 0.8

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The sentence by which each licence's own notice is known.
NOTICES = {
    "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
            "General Public License as published by the Free Software Foundation",
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
              "compliance with the License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-nc-nd": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                   "International License",
    "cc-by-nc-sa": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                   "International License",
    "cc-by-nd": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
            "General Public License as published by the Free Software Foundation",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

PLACES = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
BLOCKS = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("containment", pa.float64())]))


class Notice(NamedTuple):
    """Distinct words of a notice, rarest first, as hashes; ``length`` counts all its words."""

    label: str
    words: np.ndarray
    length: int


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return find_words(data, np.array([0, len(data)]), ALPHANUMERIC).hashes


def word_counts(docs: DataFrame, text: str, words: np.ndarray) -> np.ndarray:
    """How often each of ``words`` (sorted hashes) occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"]):
                found = find_words(data, offsets, ALPHANUMERIC).hashes
                at = np.minimum(np.searchsorted(words, found), len(words) - 1)
                total += np.bincount(at[words[at] == found], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(words))), pa.array(total)], ["word", "n"])

    parts = docs.select(F.col(text).alias("text")).mapInArrow(count, "word bigint, n bigint")
    counts = np.zeros(len(words), np.int64)
    for word, n in parts.groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    return counts


def order_notices(docs: DataFrame, text: str = "text", notices: dict[str, str] | None = None) -> list[Notice]:
    """The notices with their words ordered by frequency in ``docs``."""
    lists = {label: _hashes(notice) for label, notice in (notices or NOTICES).items()}
    words = np.unique(np.concatenate(list(lists.values())))
    counts = word_counts(docs, text, words)
    out = []
    for label, own in lists.items():
        distinct = np.unique(own)
        rank = np.lexsort((distinct, counts[np.searchsorted(words, distinct)]))
        out.append(Notice(label, distinct[rank], len(own)))
    return out


def phrase_places(words: Words, phrase: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and word number of every place where the phrase's words stand in a row."""
    h = words.hashes
    at = np.flatnonzero(h == phrase[-1]) - len(phrase) + 1
    at = at[at >= 0]
    for k, word in enumerate(phrase[:-1]):
        at = at[h[at + k] == word]
    row = np.searchsorted(words.bounds, at, "right") - 1
    whole = at + len(phrase) <= words.bounds[row + 1]
    return row[whole], (at - words.bounds[row])[whole]


def notice_blocks(words: Words, notice: Notice, containment: float = CONTAINMENT) -> list[tuple[int, int, float]]:
    """Text, first word and containment of every block that reaches the threshold."""
    size = len(notice.words)
    needed = int(np.ceil(containment * size - 1e-9))
    rarest = notice.words[: size - needed + 1]
    h, step = words.hashes, notice.length
    at = np.flatnonzero(np.isin(h, rarest))
    row = np.searchsorted(words.bounds, at, "right") - 1
    block = (at - words.bounds[row]) // step
    pairs = np.stack([np.repeat(row, 2), np.stack([block, block - 1], axis=1).ravel()], axis=1)
    out = []
    for r, b in np.unique(pairs[pairs[:, 1] >= 0], axis=0).tolist():
        start = words.bounds[r] + b * step
        own = h[start : min(start + 2 * step, words.bounds[r + 1])]
        if len(own) < needed:
            continue
        shared = np.isin(notice.words, own)
        if size - int(shared.argmax()) >= needed and shared.sum() >= needed:
            out.append((r, b * step, float(shared.sum() / size)))
    return out


def best_blocks(found: list[tuple[Notice, int, float]]) -> list[tuple[str, int, float]]:
    """``(label, first word, containment)`` of the blocks of one text that overlap with no better one."""
    kept: list[tuple[Notice, int, float]] = []
    for notice, start, part in sorted(found, key=lambda b: (-b[2], -len(b[0].words), b[1])):
        if all(n is notice or start >= s + 2 * n.length or s >= start + 2 * notice.length for n, s, _ in kept):
            kept.append((notice, start, part))
    return sorted((notice.label, start, part) for notice, start, part in kept)


def licence_marks(text: Column | str, notices: list[Notice], containment: float = CONTAINMENT) -> Column:
    """``(n_words, places, blocks)`` of a text column: places of phrases, and blocks that hold a notice."""
    phrases = [(label, np.array([hash_of(w) for w in phrase.split()], np.uint64)) for phrase, label in PHRASES.items()]

    @F.arrow_udf(
        "n_words bigint, places array<struct<label:string,start:bigint>>, "
        "blocks array<struct<label:string,start:bigint,containment:double>>"
    )
    def marks(texts: pa.Array) -> pa.Array:
        counts: list[np.ndarray] = [np.zeros(0, np.int64)]
        places: list[list] = [[] for _ in range(len(texts))]
        blocks: list[list] = [[] for _ in range(len(texts))]
        for first, _, data, offsets in text_slices(texts):
            words = find_words(data, offsets, ALPHANUMERIC)
            counts.append(np.diff(words.bounds))
            for label, phrase in phrases:
                for row, start in zip(*phrase_places(words, phrase)):
                    places[first + row].append((label, int(start)))
            for notice in notices:
                for row, start, part in notice_blocks(words, notice, containment):
                    blocks[first + row].append((notice, start, part))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(counts)), pa.array(places, PLACES), pa.array(map(best_blocks, blocks), BLOCKS)],
            ["n_words", "places", "blocks"],
        )

    return marks(text)

"""How quality filters interact: what each removes in every order in which they can run.

A document leaves at the first filter it fails, so what a filter removes depends
on those before it.  Every document is reduced to the set of filters it fails,
and the sets are counted by part of the corpus; everything else follows from
these few counts:

* A matrix has 0 where a set of failures holds a filter and infinity elsewhere.
* Another has the position of each filter in each order.
* Their min-plus product is the step at which each set leaves in each order.
  Counts are added up at those steps.

The filters are: ``A`` too few words, ``B`` too many repeated words, ``C`` too
many capitals, ``D`` characters of markup or code, ``E`` a copy of a document
with a smaller key.  A null text is empty; a null key counts as greater than all
others.  A repeated row is a document of its own, but no copy of itself.  A null
part is the empty string.  An empty table gives an empty audit.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfeatures.operators.decode import once
from tickfeatures.session import materialize

FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT = 65  # per cent of the words
MOST_CAPITALS = 5  # per cent of the characters
MARKUP = r"[#$%&*|]"

BLANKS = r"[\x20\x09-\x0D]+"


def text_failures(text: Column, words: Column) -> list[Column]:
    """Whether a text fails the filters A to D; ``words`` is the array of its words."""
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        F.size(words) < LEAST_WORDS,
        100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
        100 * capitals > MOST_CAPITALS * F.length(text),
        text.rlike(MARKUP),
    ]


def failure_counts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """``(part, failed, n, good, toxic)``: documents by the set of filters they fail.

    Bit ``k`` of ``failed`` is set for the ``k``-th filter.  ``labels`` has a row for some of the documents, with
    ``quality`` 1 for good ones and ``toxic`` 1 for toxic ones.
    """
    split = once(
        docs.select(F.col(key).alias("key"), F.coalesce(part, F.lit("")).alias("part"), F.coalesce(text, F.lit("")).alias("text")),
        words=F.array_remove(F.split("text", BLANKS), ""),
    )
    bits = [F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(text_failures(F.col("text"), F.col("words")))]
    # Only ids, digests and bits go on: a hundred bytes a document.
    rows = materialize(split.select("key", "part", sum(bits[1:], bits[0]).alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest")))
    # The keys of this join hardly repeat, however many copies a text has.
    firsts = rows.groupBy(F.col("digest").alias("same")).agg(F.min("key").alias("first"))
    copies = rows.join(firsts, (F.col("digest") == F.col("same")) & F.col("key").eqNullSafe(F.col("first")), "left").select(
        "key", "part", F.when(F.col("same").isNull(), F.col("failed") + (1 << 4)).otherwise(F.col("failed")).alias("failed")
    )
    marks = labels.groupBy(F.col(key).alias("key")).agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic")
    )
    return copies.join(marks, "key", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count("good").alias("good"), F.count("toxic").alias("toxic")
    )


def removal_steps(failed: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The step at which each set of failures leaves in each order: a min-plus product.

    ``failed`` is a matrix of sets and filters, ``positions`` one of orders and filters, from 1.  What is never removed
    has the step after the last.
    """
    never = failed.shape[1] + 1
    cost = np.where(failed, 0, never)
    return np.minimum((cost[:, None, :] + positions[None, :, :]).min(axis=2), never)


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """The audit of one part from its counts, a row for each order and step."""
    size = len(FILTERS)
    orders = np.array(list(permutations(range(size))))
    positions = np.argsort(orders, axis=1) + 1
    failed = (counts["failed"].to_numpy()[:, None] >> np.arange(size)) & 1 > 0
    step = removal_steps(failed, positions)

    def removed(weight: str) -> np.ndarray:
        at = np.zeros((len(orders), size + 2), np.int64)
        np.add.at(at, (np.arange(len(orders)), step), counts[weight].to_numpy()[:, None])
        return at[:, 1:-1]

    n = counts["n"].to_numpy()
    gone = removed("n")
    of_filter = np.zeros(size, np.int64)
    np.add.at(of_filter, orders, gone)
    only = failed.sum(axis=1) == 1
    return pd.DataFrame({
        "part": counts["part"].iloc[0],
        "filter_order": np.repeat(["".join(FILTERS[k] for k in order) for order in orders], size),
        "step": np.tile(np.arange(1, size + 1), len(orders)),
        "kept": (n.sum() - gone.cumsum(axis=1)).ravel(),
        "removed": gone.ravel(),
        "redundant": ((n @ failed)[orders] - gone).ravel(),
        "unique_fails": (n[only] @ failed[only])[orders].ravel(),
        "good_lost": removed("good").ravel(),
        "toxic_lost": removed("toxic").ravel(),
        "shapley": of_filter[orders].ravel(),
    })


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """A row for each part, order of the filters and step.

    ``kept`` documents are left after the step and ``removed`` ones leave at it; ``redundant`` ones fail its filter but
    left before, and ``unique_fails`` fail no other.  ``good_lost`` and ``toxic_lost`` count labelled documents among the
    removed.  ``shapley`` is what the filter removes over all orders, its fair share times their number.
    """
    return failure_counts(docs, labels, key, text, part).groupBy("part").applyInPandas(
        audit_part,
        "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
        "good_lost bigint, toxic_lost bigint, shapley bigint",
    )

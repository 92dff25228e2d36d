"""Near duplicates by a chosen-path join on word shingles.

A document is the set of its runs of five words (a shorter text is one run);
two documents are linked when the Jaccard similarity of their sets is at least
0.8.  The steps, each a Spark job over all documents:

1. Equal sets are collapsed to one representative, so copies cost nothing later.
2. Every set is sketched by minimum hashes.  A run of the join splits all sets
   on one or two sampled coordinates, so that sets with the same minimum, a
   shared token, meet in a bucket.  Buckets above a size are split again on
   other coordinates.  Runs are repeated until a pair at the threshold meets
   with the wanted probability.
3. Small buckets are compared by brute force on the sketches, with a margin
   below the threshold; the links form groups.  A bucket that stays large after
   the last split holds sets that agree in all sampled tokens: it is one group.
4. Within groups, sets are compared exactly, block by block, which gives the
   links and by them the classes.

The result has one row per document: the least key of its class and the number
of documents it is linked to.  A document without words (or null) is a class of
its own without links.  A repeated row counts as a copy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfeatures.llm.components import connected_components
from tickfeatures.llm.groups import by_group
from tickfeatures.llm.words import ALPHANUMERIC, find_words, mix, shingles, text_slices
from tickfeatures.session import materialize, run_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99

COORDINATES = 128
MARGIN = 0.15
BUCKET_LIMIT = 500
MAX_SPLITS = 4
SECOND_SPLIT = 0.25  # how often a bucket is split on a second coordinate: 1.25 on average, 1 / SIMILARITY
BLOCK = 500


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL, splits: int = MAX_SPLITS) -> int:
    """Runs until a pair at the threshold meets in a bucket of the last split with probability ``recall``."""
    meet = 1.0
    for _ in range(splits):
        shared = similarity * meet
        meet = (1 - SECOND_SPLIT) * shared + SECOND_SPLIT * (1 - (1 - shared) ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def token_sets(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 44-bit tokens of each text, and their bounds."""
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keyed = np.sort((row << np.uint64(44)) | (hashes >> np.uint64(20)))
    keyed = keyed[np.concatenate([[True], keyed[1:] != keyed[:-1]])[: len(keyed)]]
    ends = np.searchsorted(keyed, np.arange(len(bounds), dtype=np.uint64) << np.uint64(44))
    return keyed & np.uint64((1 << 44) - 1), ends


def sketches(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Minimum hashes of each non-empty set: one token range per coordinate.

    An empty range takes the minimum of another, found by hashing its number,
    so that two sets still agree in a coordinate as often as they are similar.
    """
    rows = len(bounds) - 1
    shift = np.uint64(44 - int(math.log2(COORDINATES)))
    row = np.repeat(np.arange(rows), np.diff(bounds))
    slot = row * COORDINATES + (tokens >> shift).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]])[: len(slot)])
    out = np.zeros(rows * COORDINATES, np.uint32)
    filled = np.zeros(rows * COORDINATES, bool)
    out[slot[first]] = mix(tokens[first]) >> np.uint64(32)
    filled[slot[first]] = True
    source = filled.copy()
    empty = np.flatnonzero(~filled & np.repeat(np.diff(bounds) > 0, COORDINATES))
    attempt = 0
    while len(empty):
        attempt += 1
        number = (empty % COORDINATES + attempt * COORDINATES).astype(np.uint64)
        other = empty - empty % COORDINATES + (mix(number) % np.uint64(COORDINATES)).astype(np.int64)
        found = source[other]
        out[empty[found]] = out[other[found]]
        empty = empty[~found]
    return out.reshape(rows, COORDINATES)


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per row from ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    ).cast(pa.binary())


def shingle_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(id, content, sketch, tokens)`` of every document with words; ``content`` is equal for equal sets."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch["text"]):
                tokens, bounds = token_sets(*shingles(find_words(data, offsets, ALPHANUMERIC), SHINGLE_WORDS))
                some = np.diff(bounds) > 0
                edges = np.append(bounds[:-1][some], len(tokens))
                content = [np.zeros(0, np.uint64)] * 2
                if some.any():
                    content = [np.add.reduceat(mix(tokens ^ np.uint64(seed << 50)), edges[:-1]) for seed in (1, 2)]
                sketch = sketches(tokens, edges)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(start, end - start).filter(pa.array(some)),
                        _binary(np.stack(content, axis=1).ravel(), np.arange(len(edges)) * 2),
                        _binary(sketch.ravel(), np.arange(len(edges)) * COORDINATES),
                        _binary((tokens >> np.uint64(12)).astype(np.uint32), edges),
                    ],
                    ["id", "content", "sketch", "tokens"],
                )

    kind = dict(docs.dtypes)[key]
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        sets, f"id {kind}, content binary, sketch binary, tokens binary"
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, COORDINATES)


def split(buckets: DataFrame) -> DataFrame:
    """Send the sets of each bucket (``node``, ``id``, ``sketch``) to its one or two child buckets."""

    def children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch["node"].to_numpy().view(np.uint64)
            sketch = _matrix(batch["sketch"])
            for pick in (1, 2):
                draw = mix(node + np.uint64(pick))
                rows = np.arange(len(node))
                if pick == 2:
                    rows = np.flatnonzero((draw >> np.uint64(40)) < np.uint64(SECOND_SPLIT * (1 << 24)))
                coordinate = (draw[rows] % np.uint64(COORDINATES)).astype(np.int64)
                child = mix(draw[rows] ^ sketch[rows, coordinate].astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(child.view(np.int64)), batch["id"].take(pa.array(rows))], ["node", "id"]
                )

    return buckets.select("node", "id", "sketch").mapInArrow(children, f"node bigint, id {dict(buckets.dtypes)['id']}")


def meeting_buckets(distinct: DataFrame, runs: int) -> tuple[DataFrame, DataFrame]:
    """Buckets (``node``, ``id``) to compare, and links (``a``, ``b``) of those that stay large."""
    sketch = distinct.select("id", "sketch")
    current = sketch.withColumn("node", F.explode(F.array(*[F.xxhash64(F.lit(run)) for run in range(runs)])))
    small = None
    for level in range(1, MAX_SPLITS + 1):
        nodes = materialize(split(current))
        sizes = materialize(nodes.groupBy("node").agg(F.count("*").alias("n"), F.min("id").alias("least")).where("n > 1"))
        met = nodes.join(sizes, "node")
        few = met.where(F.col("n") <= BUCKET_LIMIT).select("node", "id")
        small = few if small is None else small.unionByName(few)
        large = met.where(F.col("n") > BUCKET_LIMIT)
        if level == MAX_SPLITS or sizes.where(F.col("n") > BUCKET_LIMIT).isEmpty():
            return small, large.select(F.col("id").alias("a"), F.col("least").alias("b"))
        current = large.select("node", "id").join(sketch, "id")


def _least_linked(linked: np.ndarray) -> np.ndarray:
    """The least row reachable from each row of a symmetric matrix of links."""
    least = np.arange(len(linked))
    while True:
        now = np.minimum(least, np.where(linked, least, len(linked)).min(axis=1))
        now = now[now]
        if (now == least).all():
            return least
        least = now


def sketch_links(buckets: DataFrame, similarity: float) -> DataFrame:
    """Links within small buckets (``node``, ``id``, ``sketch``): each set to the least one it reaches."""
    least = (similarity - MARGIN) * COORDINATES

    def compare(bucket: pa.Table) -> pa.RecordBatch | None:
        if len(bucket) < 2:
            return None
        sketch = _matrix(bucket["sketch"])
        linked = np.stack([(sketch == row).sum(axis=1) >= least for row in sketch])
        to = _least_linked(linked)
        rows = np.flatnonzero(to != np.arange(len(to)))
        ids = bucket["id"].combine_chunks()
        return pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), ids.take(pa.array(to[rows]))], ["a", "b"])

    kind = dict(buckets.dtypes)["id"]
    return (
        buckets.select("node", "id", "sketch").repartition("node").sortWithinPartitions("node")
        .mapInArrow(by_group(["node"], compare), f"a {kind}, b {kind}")
    )


def shared_counts(tokens: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    owner = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
    _, token, count = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    common = count[token] > 1
    number = (np.cumsum(count > 1) - 1)[token[common]]
    owner = owner[common]
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[order]
    shared = np.zeros((len(tokens), len(tokens)), np.float32)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, 2048):
        a, b = np.searchsorted(number, [start, start + 2048])
        has = np.zeros((len(tokens), 2048), np.float32)
        has[owner[a:b], number[a:b] - start] = 1
        shared += has @ has.T
    return shared


def exact_links(members: DataFrame, similarity: float) -> DataFrame:
    """``(id, to, n_links)`` from groups (``group``, ``id``, ``copies``, ``tokens``) compared in pairs of blocks.

    ``n_links`` counts linked documents in the pair of blocks; ``to`` is the least set reached there.
    """
    sizes = materialize(members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = (
        members.join(sizes, "group")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("task", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")))
        .select("task", "id", "copies", "tokens", "own", (F.col("own") == F.col("other")).alias("alone"))
    )

    def compare(group: pa.Table) -> pa.RecordBatch:
        tokens = [np.frombuffer(t, np.uint32) for t in group["tokens"].to_pylist()]
        size = np.array([len(t) for t in tokens])
        shared = shared_counts(tokens)
        linked = shared >= similarity * (size[:, None] + size - shared) - 1e-6
        own = group["own"].to_numpy()
        if not group["alone"][0].as_py():
            linked &= own[:, None] != own
        np.fill_diagonal(linked, False)
        ids = group["id"].combine_chunks()
        return pa.RecordBatch.from_arrays(
            [ids, ids.take(pa.array(_least_linked(linked))), pa.array(linked @ group["copies"].to_numpy())],
            ["id", "to", "n_links"],
        )

    kind = dict(members.dtypes)["id"]
    return (
        placed.repartition("task").sortWithinPartitions("task")
        .mapInArrow(by_group(["task"], compare), f"id {kind}, to {kind}, n_links bigint")
    )


def similar_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """``(key, class_id, n_links)`` for every document; ``key`` must be a unique number."""
    spark = docs.sparkSession
    folder = run_folder(spark, "shingle-sets")
    shingle_sets(docs, key, text).write.parquet(folder)
    sets = spark.read.parquet(folder)
    copies = materialize(sets.groupBy("content").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    firsts = copies.select(F.col("first").alias("id"), "copies")

    small, large = meeting_buckets(sets.select("id", "sketch").join(firsts, "id"), runs_needed(similarity, recall))
    near = sketch_links(small.join(sets.select("id", "sketch"), "id"), similarity)
    groups = materialize(connected_components(near.unionByName(large)))
    members = groups.select("id", F.col("component").alias("group")).join(firsts, "id").join(
        sets.select("id", "tokens"), "id"
    ).dropDuplicates(["id"])
    links = materialize(exact_links(members, similarity))
    classes = connected_components(links.select(F.col("id").alias("a"), F.col("to").alias("b")))
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    of_first = materialize(
        copies.join(classes.withColumnRenamed("id", "first"), "first", "left").join(
            counts.withColumnRenamed("id", "first"), "first", "left"
        ).select(
            "content",
            F.coalesce("component", "first").alias("class_id"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    of_each = sets.select(F.col("id").alias(key), "content").distinct().join(of_first, "content").drop("content")
    return docs.select(key).join(of_each, key, "left").select(
        key, F.coalesce("class_id", key).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )

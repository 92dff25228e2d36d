"""Packing of tokenized documents into sequences of fixed length.

A document's tokens are its text's byte-level BPE ids and a closing id; the
string of an added token, such as an end mark, is that one token.  Only a
document longer than a sequence is cut: into full pieces, of which the first
may be shorter.  Pieces are placed by bounded-space best fit: each goes to the
open sequence with the least room that still holds it.  Open sequences are
found by their free space in a bitset, and when too many are open the fullest
is closed.

Pieces are packed in groups of about a hundred million tokens.  Groups are
formed by a hash of the document's key, so lengths are mixed evenly and a task
that runs again makes the same sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfeatures.llm import tokens
from tickfeatures.session import materialize

CAPACITY = 2048
CLOSING_ID = 0
OPEN_SEQUENCES = 1024
GROUP_SEQUENCES = 1 << 15

PIECES = "array<struct<start:bigint,length:bigint,ids_crc32:bigint>>"


def document_ids(text: str | None, ranks: str) -> np.ndarray:
    """The ids of one document, the closing id included; a null text is empty."""
    return np.append(tokens.encode(text or "", ranks), CLOSING_ID).astype("<u4")


def cut(length: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all are full but perhaps the first."""
    first = length % capacity or capacity
    return [(0, first)] + [(at, capacity) for at in range(first, length, capacity)]


def token_pieces(text: Column | str, capacity: int = CAPACITY, ranks: str | None = None) -> Column:
    """The pieces of a text column's documents, each with the CRC-32 of its ids."""

    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))

    @F.arrow_udf(PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        path, out = ranks or tokens.ranks_path(), []
        for t in texts:
            ids = document_ids(t.as_py(), path)
            out.append([(s, n, zlib.crc32(ids[s : s + n].tobytes())) for s, n in cut(len(ids), capacity)])
        return pa.array(out, kind)

    return pieces(text)


class OpenSequences:
    """At most ``limit`` open sequences, found by free space: bit ``f`` is set where one has ``f`` left."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free, self.open, self.started = 0, 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset where a piece of ``length`` goes."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            sequence, free = self.started, self.capacity
            self.started += 1
        rest = free - length
        if rest:
            self.by_free[rest].append(sequence)
            self.free |= 1 << rest
            self.open += 1
        return sequence, self.capacity - free


def pack(pieces: DataFrame, key: str, capacity: int = CAPACITY, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` (``key``, ``piece``, ``length`` and any others) with ``sequence_id`` and ``offset``.

    Offsets of a sequence run without gaps from 0.  An empty table gives an empty table.
    """
    pieces = materialize(pieces)
    total = pieces.agg(F.sum("length")).first()[0] or 0
    widest = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = min(widest, -(-total // (capacity * GROUP_SEQUENCES)) or 1)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(capacity, open_sequences)
        for batch in batches:
            placed = np.array([bins.place(n) for n in batch["length"].to_pylist()], np.int64).reshape(-1, 2)
            first = np.int64(batch["_group"][0].as_py() << 40) if len(batch) else 0
            columns = [c for n, c in zip(batch.schema.names, batch.columns) if n != "_group"]
            names = [n for n in batch.schema.names if n != "_group"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(first + placed[:, 0]), pa.array(placed[:, 1])], [*names, "sequence_id", "offset"]
            )

    order = F.xxhash64(key)
    return (
        pieces.repartition(groups, order)
        .withColumn("_group", F.spark_partition_id())
        .sortWithinPartitions(order, key, "piece")
        .mapInArrow(packed, f"{_ddl(pieces)}, sequence_id bigint, offset bigint")
    )


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", ranks: str | None = None) -> DataFrame:
    """One row per piece of every document: where it starts, its length and checksum, and its place."""
    pieces = docs.select(key, F.posexplode(token_pieces(text, ranks=ranks)).alias("piece", "p")).select(
        key, "piece", "p.start", "p.length", "p.ids_crc32"
    )
    return pack(pieces, key)


def sequence_tokens(docs: DataFrame, placed: DataFrame, key: str = "doc_id", text: str = "text", ranks: str | None = None) -> DataFrame:
    """The token ids of every packed sequence: ``(sequence_id, ids)``, ready to be written as training data.

    ``placed`` is the result of :func:`pack_documents` for ``docs``, whose ``key`` must be unique.
    """

    @F.arrow_udf("array<array<int>>")
    def cut_ids(texts: pa.Array, places: pa.Array) -> pa.Array:
        path, out = ranks or tokens.ranks_path(), []
        for t, pieces in zip(texts, places):
            ids = document_ids(t.as_py(), path).astype(np.int32)
            out.append([ids[p["start"] : p["start"] + p["length"]] for p in pieces.as_py()])
        return pa.array(out, pa.list_(pa.list_(pa.int32())))

    place = F.struct("start", "length", "sequence_id", "offset")
    places = placed.groupBy(F.col(key).alias("_key")).agg(F.collect_list(place).alias("_places"))
    pieces = (
        docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(places, "_key")
        .select("_places", cut_ids("_text", "_places").alias("ids"))
        .select(F.inline(F.arrays_zip(F.col("_places.sequence_id").alias("sequence_id"), F.col("_places.offset").alias("offset"), "ids")))
    )
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(in_order, lambda p: p["ids"])).alias("ids"))

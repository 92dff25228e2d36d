"""Questions of many texts about the whole corpus, answered in one exchange.

Some operators must know of each word run of a text what the rest of the corpus
holds: how often it occurs, or whether an earlier document has it.  One row per
run would swell the corpus many times over, so runs travel as packed 64-bit
names:

1. ``slice_documents`` writes the documents as slices of a few megabytes.
2. ``look_up`` lets every slice name its runs, each once, and deals the names
   out by their value.  All slices' questions about a name meet in one task,
   where they are answered, and the answers return to their slices.  A run that
   fills half the corpus is still asked about only once per slice.

Both steps are plain Spark jobs over tables in the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfeatures.llm.groups import by_group
from tickfeatures.llm.words import SLICE_BYTES, text_slices
from tickfeatures.session import run_folder

CODEC = "zstd"


class Questions(NamedTuple):
    """Names to ask about, in an order of the asker's choice, and for each a number that goes with it."""

    names: np.ndarray
    numbers: np.ndarray


def pack(array: np.ndarray) -> bytes:
    """Numbers, compressed byte by byte: first all lowest bytes, then all second ones and so on."""
    planes = np.ascontiguousarray(array).view(np.uint8).reshape(len(array), array.itemsize).T
    return len(array).to_bytes(8, "little") + pa.compress(np.ascontiguousarray(planes), CODEC, asbytes=True)


def unpack(data: bytes, kind: str) -> np.ndarray:
    count, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], count * width, CODEC, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).ravel()


def slice_documents(docs: DataFrame, key: str, text: str, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """A written table of slices: ``slice`` is a number, ``data`` holds the keys and texts ordered by key."""

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, *_ in text_slices(batch["text"], slice_bytes):
                part = batch.slice(start, end - start).sort_by("key")
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression=CODEC)) as writer:
                    writer.write_batch(part)
                yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()])], ["data"])

    folder = run_folder(docs.sparkSession, "slices")
    (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .mapInArrow(slices, "data binary")
        .select(F.monotonically_increasing_id().alias("slice"), "data")
        .write.option("compression", "none").parquet(folder)
    )
    return docs.sparkSession.read.parquet(folder)


def documents_of(data: bytes) -> pa.RecordBatch:
    """Keys and texts of a slice."""
    return pa.ipc.open_stream(data).read_next_batch()


def _low_bytes(values: np.ndarray, width: int) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _from_low_bytes(data: bytes, width: int) -> np.ndarray:
    full = np.zeros((len(data) // width, 8), np.uint8)
    full[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return full.view("<u8").ravel()


def pack_names(names: np.ndarray, rising: bool) -> bytes:
    """Names of one bucket: rising ones, of 48 bits, as gaps; others without the highest byte, which the bucket tells."""
    if not rising:
        return _low_bytes(names, 7)
    gaps = np.diff(names) >> np.uint64(16)
    width = (int(gaps.max()).bit_length() + 7) // 8 if len(gaps) else 1
    return names[:1].astype("<u8").tobytes() + bytes([width]) + _low_bytes(gaps, width)


def unpack_names(data: bytes, rising: bool) -> np.ndarray:
    if not rising:
        return _from_low_bytes(data, 7)
    gaps = _from_low_bytes(data[9:], data[8]) << np.uint64(16)
    return np.cumsum(np.concatenate([np.frombuffer(data[:8], "<u8"), gaps]), dtype=np.uint64)


def _dealt(names: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of names by bucket, and where each bucket begins; a bucket is a range of names."""
    bucket = ((names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def look_up(
    slices: DataFrame,
    ask: Callable[[pa.RecordBatch], Questions],
    answer: Callable[[np.ndarray, np.ndarray], np.ndarray],
    use: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
    rising: bool = False,
) -> DataFrame:
    """Rows that ``use`` makes of each slice and the answers to its questions, in the order asked.

    ``answer`` gets all names of a bucket, with the numbers that came with them.
    ``rising`` says that names are asked about in rising order and that their lowest 16 bits
    are 0; they then take half the room.
    """
    buckets = int(slices.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch["slice"], batch["data"]):
                names, numbers = ask(documents_of(data.as_py()))
                order, ends = _dealt(names, buckets)
                names, numbers = names[order], numbers[order]
                some = np.flatnonzero(np.diff(ends))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(some.astype(np.int32)),
                        pa.array([number.as_py()] * len(some), pa.int64()),
                        pa.array([pack_names(names[ends[b] : ends[b + 1]], rising) for b in some], pa.binary()),
                        pa.array([pack(np.diff(numbers[ends[b] : ends[b + 1]], prepend=0)) for b in some], pa.binary()),
                    ],
                    ["bucket", "slice", "names", "numbers"],
                )

    def reply(bucket: pa.Table) -> pa.RecordBatch:
        names, numbers, sizes = [], [], []
        for n, k in zip(bucket["names"], bucket["numbers"]):
            names.append(unpack_names(n.as_py(), rising))
            numbers.append(np.cumsum(unpack(k.as_py(), "<i8")))
            sizes.append(len(names[-1]))
        answers = np.split(answer(np.concatenate(names), np.concatenate(numbers)), np.cumsum(sizes)[:-1])
        return pa.RecordBatch.from_arrays(
            [bucket["slice"].combine_chunks(), bucket["bucket"].combine_chunks(), pa.array([pack(a.astype("<i8")) for a in answers])],
            ["slice", "bucket", "answers"],
        )

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, replies in zip(batch["data"], batch["replies"]):
                documents = documents_of(data.as_py())
                names = ask(documents).names
                order, _ = _dealt(names, buckets)
                given = np.empty(len(names), np.int64)
                by_bucket = sorted((replies.as_py() or []), key=lambda r: r["bucket"])
                given[order] = np.concatenate([np.zeros(0, "<i8"), *(unpack(r["answers"], "<i8") for r in by_bucket)])
                yield use(documents, given)

    replies = (
        slices.mapInArrow(deal, "bucket int, slice bigint, names binary, numbers binary")
        .repartitionById(buckets, "bucket").sortWithinPartitions("bucket")
        .mapInArrow(by_group(["bucket"], reply), "slice bigint, bucket int, answers binary")
        .groupBy("slice").agg(F.collect_list(F.struct("bucket", "answers")).alias("replies"))
    )
    return slices.join(replies, "slice", "left").select("data", "replies").mapInArrow(finish, schema)

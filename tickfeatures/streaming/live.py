"""The live feature job on Structured Streaming.

Dataflow (each arrow is a checkpointed streaming query)::

    landed frames --decode--> decoded table (partitioned: outcome=tick | reject)
    decoded ticks --30 s watermark, sliding windows--> one feature table per horizon

* Frames are decoded once.  The decoded table is a file sink, so its
  ``_spark_metadata`` log makes it an exactly-once source for the horizon
  queries; its ``outcome=tick`` part is the shared tick table and its
  ``outcome=reject`` part the quarantine.
* Redelivered copies of a frame are exact copies, so duplicates are dropped
  on ``frame_id`` whatever the landing order.
* Each horizon groups ticks by ``F.window`` under one event-time watermark
  for all tickers and appends every window once, when the watermark passes
  its end.  Late ticks are dropped only from windows already closed.
* Each horizon stream carries an ``observe`` of its range check, so every
  micro-batch reports rows, null values and violations while all rows are
  still written.

* The online table has the current row per ticker of each horizon.  Every
  change writes a new version of this small table; the newest one that is
  complete is current, so readers always find a whole one.

Every query checkpoints under the job folder; running the job again with the
same folder resumes where it stopped, with no row lost or written twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tickfeatures.config import WATERMARK_DELAY
from tickfeatures.functions.columns import normalise_ticker
from tickfeatures.operators import decode, validation, windows
from tickfeatures.operators.store import latest_per_key
from tickfeatures.session import LEAST_STATE_PARTITIONS, files_in, path_exists, shuffle_partitions, use_rocksdb_state
from tickfeatures.sources.feature_store import FeatureStore, FeatureTableSpec

FRAME_SCHEMA = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.FloatType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)

# State partitions whose closed windows share one file of a micro-batch.
PARTITIONS_PER_FILE = 16

# Range-check counts of one micro-batch of one feature table.
REPORT_SCHEMA = "fg_name string, fg_version int, batch_id long, rows long, null_values long, violations long"


def frame_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed frames in ``folder`` (Parquet) as a stream."""
    r = spark.readStream.schema(FRAME_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def text_frames(spark: SparkSession, folder: str, stream: bool = True) -> DataFrame:
    """Frames landed as text files, one JSON message per line, in the frame layout.

    Text files carry no message id or arrival time, so ``frame_id`` is a
    64-bit hash of the message text (a redelivered copy has the same text,
    hence the same id) and ``received_at`` is the landing time of the file.
    """
    reader = spark.readStream if stream else spark.read
    raw = reader.format("text").load(folder)
    return raw.select(
        F.xxhash64("value").alias("frame_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.lit(None).cast("string").alias("msg_key"),
        "value",
    )


def decoded_frames(frames: DataFrame, products: Sequence[str] | None = None) -> DataFrame:
    """Ticks and rejects of a frame stream, one row per frame, raw text kept for rejects only.

    With ``products``, ticks of other products are left out, so they never
    move the watermark either.  Every frame id seen is kept in state, so
    copies are dropped whatever the order in which frames land.
    """
    c = decode.classify_frames(frames.select("frame_id", "received_at", "value"))
    wanted = F.col("outcome") != "skip"
    if products is not None:
        listed = normalise_ticker("ticker").isin([p.strip().lower() for p in products])
        wanted = (F.col("outcome") == "reject") | ((F.col("outcome") == "tick") & listed)
    kept = c.where(wanted).select(
        "frame_id", "received_at", "ticker", "ts", "price", "reason",
        F.when(F.col("outcome") == "reject", F.col("value")).alias("value"), "outcome",
    )
    return kept.dropDuplicates(["frame_id"])


def checked_features(
    ticks: DataFrame,
    spec: FeatureTableSpec,
    watermark: str = WATERMARK_DELAY,
) -> DataFrame:
    """Closed windows of one table's horizon, observed by its range check."""
    from tickfeatures.config import Horizon

    h = Horizon(spec.name, spec.window_minutes, spec.slide_minutes, spec.version)
    rows = windows.window_features(ticks.withWatermark("ts", watermark), h)
    return validation.counted(rows, metric_name(spec), spec.check)


def metric_name(spec: FeatureTableSpec) -> str:
    return f"check:{spec.name}:v{spec.version}"


class CheckRecorder(StreamingQueryListener):
    """Collects the range-check counts of every micro-batch of the horizon queries.

    Progress events arrive on the listener thread, in order and before the
    event that a query has ended; :meth:`await_end` waits for that event, after
    which no count is outstanding.
    """

    def __init__(self, specs: Sequence[FeatureTableSpec]) -> None:
        self.names = {metric_name(s): s.name for s in specs}
        self.pending: list[tuple[str, dict]] = []
        self.ended: set[str] = set()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        for metric, name in self.names.items():
            if metric in (p.observedMetrics or {}):
                self.pending.append((name, {"batch_id": p.batchId, **p.observedMetrics[metric].asDict()}))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.add(str(event.runId))

    def await_end(self, queries: Sequence[StreamingQuery], seconds: float = 60) -> None:
        deadline = time.monotonic() + seconds
        while not {str(q.runId) for q in queries} <= self.ended and time.monotonic() < deadline:
            time.sleep(0.05)

    def drain(self) -> dict[str, list[dict]]:
        taken, self.pending = self.pending, []
        out: dict[str, list[dict]] = {}
        for name, batch in taken:
            out.setdefault(name, []).append(batch)
        return out


@dataclass
class LiveFeatureJob:
    """Folders, tables and queries of one deployment of the live job.

    ``products`` names the product ids to subscribe to; None takes all.
    ``state_partitions`` is the number of tasks and state stores of each
    micro-batch; :func:`tickfeatures.session.state_partitions` finds it from the
    landed input, and queries keep the number they first started with.
    """

    spark: SparkSession
    root: str
    database: str
    specs: Sequence[FeatureTableSpec]
    watermark: str = WATERMARK_DELAY
    products: Sequence[str] | None = None
    state_partitions: int = LEAST_STATE_PARTITIONS

    def __post_init__(self) -> None:
        use_rocksdb_state(self.spark)
        self.root = self.root.rstrip("/")
        self.store = FeatureStore(self.spark, f"{self.root}/tables", self.database)
        self.recorder = CheckRecorder(self.specs)
        self.online_versions: list[str] = []

    @property
    def decoded_path(self) -> str:
        return f"{self.root}/decoded"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def setup(self) -> None:
        """Create the feature tables if absent."""
        self.store.create_all(self.specs)

    def start_decode(self, frames: DataFrame, trigger: dict) -> StreamingQuery:
        with shuffle_partitions(self.spark, self.state_partitions):
            return (
                decoded_frames(frames, self.products)
                .writeStream.format("parquet")
                .partitionBy("outcome")
                .option("path", self.decoded_path)
                .option("checkpointLocation", self.checkpoint("decode"))
                .outputMode("append")
                .trigger(**trigger)
                .queryName(f"decode_{self.database}")
                .start()
            )

    def tick_stream(self) -> DataFrame:
        s = self.spark.readStream.schema(DECODED_SCHEMA).parquet(self.decoded_path)
        return s.where(F.col("outcome") == "tick").select("frame_id", "ticker", "ts", "price", "received_at")

    def upstream(self, frames: DataFrame) -> list[tuple[Callable[[dict], StreamingQuery], str | None]]:
        """The queries before the feature tables, in order, and the tables they write; None if one can be read before its first batch."""
        return [(partial(self.start_decode, frames), self.decoded_path)]

    def start_features(self, spec: FeatureTableSpec, trigger: dict) -> StreamingQuery:
        with shuffle_partitions(self.spark, self.state_partitions):
            return (
                checked_features(self.tick_stream(), spec, self.watermark)
                .repartition(-(-self.state_partitions // PARTITIONS_PER_FILE))
                .writeStream.outputMode("append")
                .option("checkpointLocation", self.checkpoint(f"{spec.name}_v{spec.version}"))
                .trigger(**trigger)
                .queryName(f"{spec.name}_v{spec.version}_{self.database}")
                .toTable(self.store.qualified(spec.name, spec.version))
            )

    def start_online(self, trigger: dict) -> StreamingQuery:
        """Keep the online table current from the rows that the horizon queries append."""
        streams = None
        for s in self.specs:
            rows = self.spark.readStream.schema(self.store.read(s.name, s.version).schema).parquet(
                self.store.location(s.name, s.version)
            ).select(F.lit(s.name).alias("fg_name"), F.lit(s.version).alias("fg_version"), "*")
            streams = rows if streams is None else streams.unionByName(rows)
        view = latest_per_key(streams, ["fg_name", "fg_version", "ticker"], ["timestamp"])
        with shuffle_partitions(self.spark, self.state_partitions):
            return (
                view.writeStream.outputMode("complete").foreachBatch(self._replace_online)
                .option("checkpointLocation", self.checkpoint("online"))
                .trigger(**trigger).queryName(f"online_{self.database}").start()
            )

    def _replace_online(self, view: DataFrame, batch_id: int) -> None:
        path = f"{self.root}/online/version={time.time_ns()}"
        view.coalesce(1).write.parquet(path)
        self.online_versions.append(path)
        # Readers may still hold the version before this one; older ones that this run wrote can go.
        while len(self.online_versions) > 2:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(self.online_versions.pop(0))
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)

    def online(self) -> DataFrame:
        """The current row per table and ticker, as last written."""
        schema = "fg_name string, fg_version int, ticker string, timestamp bigint, price_avg float, price_max float, price_min float"
        for version in sorted(files_in(self.spark, f"{self.root}/online"), reverse=True):
            path = f"{self.root}/online/{version}"
            if "_SUCCESS" in files_in(self.spark, path):
                return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def run_available(self, frames: DataFrame, online: bool = False) -> dict[str, list[dict]]:
        """Process everything landed so far, then stop; returns observed checks per table.

        The decode query finishes first so that the horizon queries see all
        of its output in the same run, and these before the online table.
        """
        self.setup()
        self.spark.streams.addListener(self.recorder)
        once = {"availableNow": True}
        try:
            for start, _ in self.upstream(frames):
                _finish([start(once)])
            queries = [self.start_features(s, once) for s in self.specs]
            _finish(queries)
            if online:
                _finish([self.start_online(once)])
            self.recorder.await_end(queries)
        finally:
            self.spark.streams.removeListener(self.recorder)
        observed = {s.name: [] for s in self.specs} | self.recorder.drain()
        self.record_checks(observed)
        return observed

    @property
    def reports_path(self) -> str:
        return f"{self.root}/check_reports"

    def record_checks(self, observed: dict[str, list[dict]]) -> None:
        """Append the range-check counts of each micro-batch to the job's report table.

        Batches are identified by table and batch id, so a batch reported
        twice (after a restart) is counted once when the reports are read.
        """
        by_name = {s.name: s for s in self.specs}
        rows = [
            (name, by_name[name].version, int(b["batch_id"]), int(b["rows"]), int(b["null_values"]), int(b["violations"]))
            for name, batches in observed.items()
            for b in batches
        ]
        self.spark.createDataFrame(rows, REPORT_SCHEMA).write.mode("append").parquet(self.reports_path)

    def check_totals(self) -> DataFrame:
        """Range-check totals per table over every micro-batch.

        Reported counts are summed.  Where they do not cover all rows of a
        table, because the job died between a commit and its report, the table
        itself is counted.
        """
        reported = {}
        if path_exists(self.spark, self.reports_path):
            reports = self.spark.read.schema(REPORT_SCHEMA).parquet(self.reports_path)
            sums = [F.sum(c).alias(c) for c in ("rows", "null_values", "violations")]
            for r in reports.dropDuplicates(["fg_name", "fg_version", "batch_id"]).groupBy("fg_name").agg(*sums).collect():
                reported[r.fg_name] = r[1:]
        totals = []
        for s in self.specs:
            table = self.store.read(s.name, s.version)
            counts = reported.get(s.name, (0, 0, 0))
            if counts[0] != table.count():
                counts = tuple(table.agg(*validation.check_counts(s.check)).first())
            totals.append((s.name, *counts, counts[2] == 0))
        return self.spark.createDataFrame(
            totals, "fg_name string, rows bigint, null_values bigint, violations bigint, success boolean"
        )

    def start(self, frames: DataFrame, interval: str = "5 seconds", online: bool = False) -> list[StreamingQuery]:
        """Start the job continuously, one micro-batch every ``interval``.

        Queries read the tables before them through their commit logs, so each
        starts with the first batch that the one before it has committed.
        A listener collects each micro-batch's range-check counts; call
        :meth:`flush_checks` from time to time to append them to the report table.
        """
        self.setup()
        self.spark.streams.addListener(self.recorder)
        trigger = {"processingTime": interval}
        queries = []
        for start, path in self.upstream(frames):
            queries.append(start(trigger))
            # The log's first entries are compacted and removed in time, so any committed batch will do.
            while path and not any(name[:1].isdigit() for name in files_in(self.spark, f"{path}/_spark_metadata")):
                if not queries[-1].isActive:
                    _finish(queries[-1:])
                    raise RuntimeError("a query ended before its first batch")
                time.sleep(0.2)
        queries += [self.start_features(s, trigger) for s in self.specs]
        return queries + [self.start_online(trigger)] * online

    def flush_checks(self) -> int:
        """Append the check counts collected since the last flush; returns the batches written."""
        observed = self.recorder.drain()
        if observed:
            self.record_checks(observed)
        return sum(len(b) for b in observed.values())

    def stop(self, queries: Sequence[StreamingQuery]) -> None:
        """Stop the queries, record their last checks and detach the listener."""
        for q in queries:
            q.stop()
        self.recorder.await_end(queries)
        self.flush_checks()
        self.spark.streams.removeListener(self.recorder)

    def ticks(self) -> DataFrame:
        """The shared tick table (batch read of the committed decode output)."""
        d = self.spark.read.schema(DECODED_SCHEMA).parquet(self.decoded_path)
        return d.where(F.col("outcome") == "tick").select("frame_id", "ticker", "ts", "price", "received_at")

    def quarantine(self) -> DataFrame:
        d = self.spark.read.schema(DECODED_SCHEMA).parquet(self.decoded_path)
        return d.where(F.col("outcome") == "reject").select("frame_id", "reason", "value")

    def features(self) -> DataFrame:
        """Rows of all feature tables, tagged with name and version."""
        parts = [self.store.history(s.name, s.version) for s in self.specs]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _finish(queries: Sequence[StreamingQuery]) -> None:
    """Wait until the queries have ended; raises what ended one early."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")

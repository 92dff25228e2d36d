"""The live job with a clock for each ticker.

Under one watermark for all tickers, a single tick dated far ahead closes every
ticker's windows, and what arrives afterwards is lost.  Here a window closes only
when a tick of its own ticker is late enough to close it, and late ticks are
kept::

    decoded ticks --clock by ticker--> closed windows --> one feature table per horizon
                                   \\-> late ticks, a row for each window they missed

A ticker's ticks count in the order in which their frames were received, so it
does not matter into which micro-batches they fall, as long as frames land in that
order.  Only the first arrival that closes each minute is put in order, so the ticks
of a busy ticker are spread over all tasks, however many a micro-batch has.

Each micro-batch writes one folder: the windows it closed, its late ticks, and the
clocks and open windows from which the next one goes on.  The folder gets its name
when it is complete, so a micro-batch that is repeated after a stop finds it and
writes nothing twice.  Like the checkpoints, it needs a file system that renames
folders in one step.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickfeatures.config import MINUTE_US, WATERMARK_DELAY_US, Horizon
from tickfeatures.functions.columns import minute_start_micros
from tickfeatures.operators import validation, windows
from tickfeatures.operators.closing import closing_times
from tickfeatures.operators.joins import small_side
from tickfeatures.session import path_exists, shuffle_partitions
from tickfeatures.sources.feature_store import FeatureTableSpec
from tickfeatures.streaming.live import LiveFeatureJob, metric_name

WINDOW = ["fg_name", "ticker", "timestamp"]

# By ``kind``: a ``closed`` or ``open`` window, a window that a ``late`` tick missed, or a ticker's ``clock`` in ``ts_us``.
OUTCOME = (
    "ticker string, fg_name string, timestamp bigint, ticks bigint, price_sum double, price_max float, price_min float, "
    "frame_id bigint, ts_us bigint, price float, kind string"
)

EARLIEST, LATEST = -(1 << 63), (1 << 63) - 1


def ordered_ticks(ticks: DataFrame) -> DataFrame:
    """``frame_id, ticker, ts, price, ts_us, minute_start, r_us`` of stored ticks; ``r_us`` is their place in order of arrival."""
    arrival = F.struct(F.coalesce(F.unix_micros("received_at"), F.lit(LATEST)).alias("us"), F.col("frame_id").alias("id"))
    return ticks.select(
        "frame_id", "ticker", "ts", "price", F.unix_micros("ts").alias("ts_us"), minute_start_micros("ts").alias("minute_start"),
        arrival.alias("r_us"),
    )


def ticker_closings(ticks: DataFrame, before: DataFrame, horizons: Sequence[Horizon], delay_us: int = WATERMARK_DELAY_US) -> DataFrame:
    """``ticker, end, closed_us``: the place in order of the tick that closes a ticker's windows ending at ``end``, if any."""
    # What a clock had reached before was reached ahead of all new ticks.
    reached = before.where("kind = 'clock'").select(
        "ticker", "ts_us", F.lit(None).cast("long").alias("minute_start"),
        F.struct(F.lit(EARLIEST).alias("us"), F.lit(EARLIEST).alias("id")).alias("r_us"),
    )
    return closing_times(ticks.select(reached.columns).unionByName(reached), horizons, delay_us, ["ticker"])


def after_closing() -> Column:
    return F.coalesce(F.col("r_us") > F.col("closed_us"), F.lit(False))


def timed_ticks(ticks: DataFrame, closings: DataFrame) -> DataFrame:
    """Ticks with ``late``: whether windows that end with the tick's own minute had closed before it."""
    own_minute = closings.select("ticker", (F.col("end") - MINUTE_US).alias("minute_start"), "closed_us")
    return ticks.join(own_minute, ["ticker", "minute_start"]).withColumn("late", after_closing()).drop("closed_us")


def checked_windows(timed: DataFrame, closings: DataFrame, horizons: Sequence[Horizon]) -> DataFrame:
    """Each window of the ticks that are late for one at least, with ``late``: whether that window had closed before the tick."""
    ends = F.inline(windows.tagged_window_ends(F.col("minute_start"), MINUTE_US, horizons))
    return (
        timed.where("late").select("ticker", "frame_id", "ts_us", "price", "r_us", ends)
        .join(closings.withColumnRenamed("end", "timestamp"), ["ticker", "timestamp"])
        .select(*WINDOW, "frame_id", "ts_us", "price", after_closing().alias("late"))
    )


def window_outcomes(
    timed: DataFrame, checked: DataFrame, before: DataFrame, horizons: Sequence[Horizon], delay_us: int = WATERMARK_DELAY_US
) -> DataFrame:
    """What new ticks lead to, as :data:`OUTCOME` rows; ``before`` has the outcomes of the micro-batch before them."""
    # Later windows close later: a tick in time for the minute's own end is in time for all its windows.
    in_time = windows.horizon_totals(windows.minute_partials(timed.where(~F.col("late"))), horizons).withColumnRenamed("tick_count", "ticks")
    price = F.col("price")
    some = checked.where(~F.col("late")).select(
        *WINDOW, F.lit(1).cast("long").alias("ticks"), price.cast("double").alias("price_sum"),
        price.alias("price_max"), price.alias("price_min"),
    )
    merged = (
        in_time.select(some.columns).unionByName(some).unionByName(before.where("kind = 'open'").select(some.columns))
        .groupBy(*WINDOW).agg(
            F.sum("ticks").alias("ticks"), F.sum("price_sum").alias("price_sum"),
            F.max("price_max").alias("price_max"), F.min("price_min").alias("price_min"),
        )
    )
    clocks = (
        timed.select("ticker", "ts_us").unionByName(before.where("kind = 'clock'").select("ticker", "ts_us"))
        .groupBy("ticker").agg(F.max("ts_us").alias("ts_us"))
    )
    closed = F.col("timestamp") + delay_us <= F.col("ts_us")
    rows = merged.join(small_side(clocks), "ticker").withColumn("kind", F.when(closed, "closed").otherwise("open")).drop("ts_us")
    missed = checked.where("late").select(*WINDOW, "frame_id", "ts_us", "price", F.lit("late").alias("kind"))
    return (
        rows.unionByName(missed, allowMissingColumns=True)
        .unionByName(clocks.withColumn("kind", F.lit("clock")), allowMissingColumns=True)
    )


@dataclass
class PerTickerFeatureJob(LiveFeatureJob):
    """The live job whose windows close by their own ticker's clock."""

    @property
    def outcomes_path(self) -> str:
        return f"{self.root}/outcomes"

    def start_windows(self, trigger: dict) -> StreamingQuery:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.outcomes_path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).mkdirs(folder)
        with shuffle_partitions(self.spark, self.state_partitions):
            return (
                self.tick_stream().writeStream.foreachBatch(self._write_outcomes)
                .option("checkpointLocation", self.checkpoint("windows"))
                .trigger(**trigger).queryName(f"windows_{self.database}").start()
            )

    def _write_outcomes(self, ticks: DataFrame, batch_id: int) -> None:
        done = f"{self.outcomes_path}/batch={batch_id}"
        if path_exists(self.spark, done):
            return
        spark = ticks.sparkSession
        earlier = f"{self.outcomes_path}/batch={batch_id - 1}"
        before = spark.read.schema(OUTCOME).parquet(earlier) if batch_id else spark.createDataFrame([], OUTCOME)
        horizons = [Horizon(s.name, s.window_minutes, s.slide_minutes, s.version) for s in self.specs]
        # Readers pass over names that begin with an underscore.
        unfinished = f"{self.outcomes_path}/_{batch_id}-{uuid.uuid4().hex[:12]}"
        placed = ordered_ticks(ticks)
        closings = ticker_closings(placed, before, horizons).persist()
        timed = timed_ticks(placed, closings).persist()
        checked = checked_windows(timed, closings, horizons).persist()
        try:
            # In order of their tables, so that the reader of one table skips the rows of the others.
            window_outcomes(timed, checked, before, horizons).sortWithinPartitions("kind", "fg_name").write.partitionBy("kind").parquet(unfinished)
        finally:
            checked.unpersist()
            timed.unpersist()
            closings.unpersist()
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        if not path(done).getFileSystem(self.spark._jsc.hadoopConfiguration()).rename(path(unfinished), path(done)):
            raise RuntimeError(f"could not rename {unfinished} to {done}")

    def upstream(self, frames: DataFrame) -> list[tuple[Callable[[dict], StreamingQuery], str | None]]:
        return [*super().upstream(frames), (self.start_windows, None)]

    def start_features(self, spec: FeatureTableSpec, trigger: dict) -> StreamingQuery:
        # The pattern names complete micro-batches only.
        closed = self.spark.readStream.schema(OUTCOME).parquet(f"{self.outcomes_path}/batch=*/kind=closed").where(F.col("fg_name") == spec.name)
        average = (F.col("price_sum") / F.col("ticks")).cast("float").alias("price_avg")
        rows = closed.select("ticker", "timestamp", average, "price_max", "price_min")
        return (
            validation.counted(rows, metric_name(spec), spec.check)
            .writeStream.outputMode("append").option("checkpointLocation", self.checkpoint(f"{spec.name}_v{spec.version}"))
            .trigger(**trigger).queryName(f"{spec.name}_v{spec.version}_{self.database}")
            .toTable(self.store.qualified(spec.name, spec.version))
        )

    def outcomes(self) -> DataFrame:
        return self.spark.read.schema(OUTCOME).parquet(self.outcomes_path)

    def late_ticks(self) -> DataFrame:
        """``frame_id, ticker, ts, price, fg_name, timestamp``: each late tick and a window that it missed."""
        return self.outcomes().where("kind = 'late'").select(
            "frame_id", "ticker", F.timestamp_micros("ts_us").alias("ts"), "price", "fg_name", "timestamp"
        )

    def window_counts(self) -> DataFrame:
        """Every closed window with its ticks in time and its late ticks; one that had only late ticks has no prices."""
        return self.outcomes().where("kind in ('closed', 'late')").groupBy(*WINDOW).agg(
            (F.max("price_sum") / F.max("ticks")).cast("float").alias("price_avg"),
            F.max("price_max").alias("price_max"), F.max("price_min").alias("price_min"),
            F.coalesce(F.max("ticks"), F.lit(0)).alias("ticks"), F.count_if(F.col("kind") == "late").alias("late_ticks"),
        )

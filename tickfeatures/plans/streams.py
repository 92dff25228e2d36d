"""Streaming jobs over landed frames and events, and their audits.

Each job runs its streaming queries over everything landed so far
(``availableNow``), under a new folder of the checkpoint root, and returns
the tables it wrote, read back in batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfeatures.config import LIVE_HORIZONS, LIVE_VERSION, SUBSCRIBED_PRODUCT, WATERMARK_DELAY
from tickfeatures.operators import delays, windows
from tickfeatures.plans import job
from tickfeatures.plans.events import EVENTS_PRICE_5_MIN_SQL, EVENT_TICKS_SQL
from tickfeatures.plans.feed import DECODE_TICKS_SQL, REJECT_COUNTS_SQL, feed_ticks
from tickfeatures.plans.horizons import ALL_HORIZONS_SQL
from tickfeatures.plans.jobs import live_version_specs
from tickfeatures.session import (
    files_in, job_folder, kept_table, materialize, path_exists, run_folder, shuffle_partitions, state_partitions, stored_version,
    use_rocksdb_state,
)
from tickfeatures.sources.events import events_as_ticks
from tickfeatures.sources.tables import read_table, stream_path, table_path
from tickfeatures.streaming import deliveries
from tickfeatures.streaming.live import FRAME_SCHEMA, LiveFeatureJob, frame_stream
from tickfeatures.streaming.per_ticker import PerTickerFeatureJob

# When the live job is stopped and resumed: after the feed's first day.
SECOND_DELIVERY = datetime(2024, 3, 5, tzinfo=timezone.utc)

FEATURE_ROW = ("fg_name", "fg_version", "ticker", "timestamp", "price_avg", "price_max", "price_min")

_TICKS_WITH_ARRIVAL_SQL = f"""
SELECT t.*, f.received_at FROM ({DECODE_TICKS_SQL}) t
JOIN (SELECT DISTINCT frame_id, received_at FROM feed_frames) f USING (frame_id)
"""

# Live job output: closed windows (end at most the greatest tick time minus 30 s).
FEATURE_STREAM_JOB_SQL = f"""
SELECT fg_name, 6 AS fg_version, ticker, "timestamp", price_avg, price_max, price_min
FROM ({ALL_HORIZONS_SQL}) a
WHERE "timestamp" <= (SELECT max(epoch_us(ts)) FROM ({DECODE_TICKS_SQL}) t) - 30000000
"""

# Streaming decode equals the batch decode.
STREAM_DECODE_TO_TICKS_SQL = DECODE_TICKS_SQL

# Streaming running reject counts equal the batch counts.
STREAM_REJECT_COUNTS_SQL = REJECT_COUNTS_SQL

# Latest closed row per table and ticker.
STREAM_ONLINE_VIEW_SQL = f"""
SELECT * FROM ({FEATURE_STREAM_JOB_SQL}) f
QUALIFY row_number() OVER (PARTITION BY fg_name, ticker ORDER BY "timestamp" DESC) = 1
"""

# Range check totals of the live job's rows against the version 6 declarations.
STREAM_VALIDATION_METRICS_SQL = f"""
WITH a AS ({FEATURE_STREAM_JOB_SQL}),
s AS (SELECT fg_name, expect_column, expect_min, expect_max FROM feature_specs WHERE fg_version = 6),
j AS (
  SELECT a.fg_name,
         CASE s.expect_column WHEN 'price_avg' THEN CAST(a.price_avg AS DOUBLE)
              WHEN 'price_max' THEN CAST(a.price_max AS DOUBLE) WHEN 'price_min' THEN CAST(a.price_min AS DOUBLE) END AS v,
         s.expect_min, s.expect_max
  FROM a LEFT JOIN s USING (fg_name)
)
SELECT fg_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS null_values,
       count(*) FILTER (WHERE v IS NOT NULL AND ((expect_min IS NOT NULL AND v < expect_min)
                                              OR (expect_max IS NOT NULL AND v > expect_max))) AS violations,
       count(*) FILTER (WHERE v IS NOT NULL AND ((expect_min IS NOT NULL AND v < expect_min)
                                              OR (expect_max IS NOT NULL AND v > expect_max))) = 0 AS success
FROM j GROUP BY fg_name
"""

# 5-minute event features of closed windows only.
EVENTS_STREAM_PRICE_5_MIN_SQL = f"""
SELECT * FROM ({EVENTS_PRICE_5_MIN_SQL}) f
WHERE "timestamp" <= (SELECT max(epoch_us(ts)) FROM ({EVENT_TICKS_SQL}) t) - 30000000
"""

_HORIZONS_SQL = """
SELECT * FROM (VALUES ('eth_usd_price_5_min', 5, 1), ('eth_usd_price_10_min', 10, 5),
                      ('eth_usd_price_60_min', 60, 10)) h(fg_name, size_m, slide_m)
"""

# Window assignments of ticks delivered one batch per arrival hour, with the watermark in force.
_HOURLY_ASSIGNMENTS_SQL = f"""
WITH t AS (
  SELECT frame_id, ticker, price, epoch_us(ts) AS us, epoch_us(received_at) // 3600000000 AS d
  FROM ({_TICKS_WITH_ARRIVAL_SQL}) x
), dm AS (SELECT d, max(us) AS m FROM t GROUP BY d),
w AS (SELECT d, max(m) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30000000 AS wm FROM dm),
h AS ({_HORIZONS_SQL})
SELECT h.fg_name, t.frame_id, t.ticker, t.price,
       (t.us // (h.slide_m * 60000000::BIGINT) + g.k) * (h.slide_m * 60000000::BIGINT) AS "timestamp",
       coalesce((t.us // (h.slide_m * 60000000::BIGINT) + g.k) * (h.slide_m * 60000000::BIGINT) <= w.wm, false) AS dropped
FROM t JOIN w USING (d) CROSS JOIN h
CROSS JOIN LATERAL generate_series(1, h.size_m // h.slide_m) AS g(k)
"""


def _two_deliveries_sql(second_from: str, wanted: str = "true") -> str:
    """Closed windows of the live job when the frames received from an instant on arrive in a second delivery."""
    return f"""
WITH r AS ({second_from}),
t AS (
  SELECT x.ticker, x.price, epoch_us(x.ts) AS us, x.received_at < (SELECT r FROM r) AS first
  FROM ({_TICKS_WITH_ARRIVAL_SQL}) x WHERE {wanted}
),
b AS (SELECT max(us) FILTER (WHERE first) - 30000000 AS w1, max(us) - 30000000 AS w FROM t),
h AS ({_HORIZONS_SQL}),
a AS (
  SELECT h.fg_name, t.ticker, t.price, t.first,
         (t.us // (h.slide_m * 60000000::BIGINT) + g.k) * (h.slide_m * 60000000::BIGINT) AS "timestamp"
  FROM t CROSS JOIN h CROSS JOIN LATERAL generate_series(1, h.size_m // h.slide_m) AS g(k)
)
SELECT fg_name, 6 AS fg_version, ticker, "timestamp", CAST(avg(price) AS FLOAT) AS price_avg,
       max(price) AS price_max, min(price) AS price_min
FROM a, b
WHERE "timestamp" <= b.w AND (first OR b.w1 IS NULL OR "timestamp" > b.w1)
GROUP BY fg_name, ticker, "timestamp"
"""


# Live job stopped after the frames received before the middle of the arrival span, then resumed.
STREAM_RESTART_SQL = _two_deliveries_sql(
    "SELECT min(received_at) + (max(received_at) - min(received_at)) / 2 AS r FROM feed_frames"
)

# Closed windows by their own ticker's clock, with ticks in time and late ones; ticks arrive by received_at and frame_id.
PER_TICKER_LIVE_JOB_SQL = f"""
WITH t AS (SELECT frame_id, ticker, price, epoch_us(ts) AS us, received_at FROM ({_TICKS_WITH_ARRIVAL_SQL}) x),
c AS (
  SELECT *, max(us) OVER (PARTITION BY ticker) AS clock,
         max(us) OVER (PARTITION BY ticker ORDER BY received_at, frame_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM t
), h AS ({_HORIZONS_SQL}),
a AS (
  SELECT h.fg_name, c.*, (c.us // (h.slide_m * 60000000::BIGINT) + g.k) * (h.slide_m * 60000000::BIGINT) AS "timestamp"
  FROM c CROSS JOIN h CROSS JOIN LATERAL generate_series(1, h.size_m // h.slide_m) AS g(k)
), l AS (SELECT *, coalesce("timestamp" + 30000000 <= before, false) AS late FROM a WHERE "timestamp" + 30000000 <= clock)
SELECT fg_name, 6 AS fg_version, ticker, "timestamp", CAST(avg(price) FILTER (WHERE NOT late) AS FLOAT) AS price_avg,
       max(price) FILTER (WHERE NOT late) AS price_max, min(price) FILTER (WHERE NOT late) AS price_min,
       count(*) FILTER (WHERE NOT late) AS ticks, count(*) FILTER (WHERE late) AS late_ticks
FROM l GROUP BY fg_name, ticker, "timestamp"
"""

# The single-product live job, stopped and resumed after the feed's first day, with the rows of its online table marked.
RUN_LIVE_JOB_SQL = f"""
SELECT *, "timestamp" = max("timestamp") OVER (PARTITION BY fg_name, ticker) AS online
FROM ({_two_deliveries_sql("SELECT TIMESTAMPTZ '2024-03-05 00:00:00+00' AS r", "ticker = 'eth-usd'")}) f
"""

# Horizons as a stream emits them under hourly deliveries.
STREAM_LATE_TICKS_SQL = f"""
WITH a AS ({_HOURLY_ASSIGNMENTS_SQL})
SELECT fg_name, 6 AS fg_version, ticker, "timestamp", CAST(avg(price) AS FLOAT) AS price_avg,
       max(price) AS price_max, min(price) AS price_min
FROM a WHERE NOT dropped
  AND "timestamp" <= (SELECT max(epoch_us(ts)) FROM ({DECODE_TICKS_SQL}) t) - 30000000
GROUP BY ALL
"""

# Windows that lost late ticks under hourly deliveries, with their values before and after the repair.
LATE_DATA_REPAIR_SQL = f"""
WITH a AS ({_HOURLY_ASSIGNMENTS_SQL})
SELECT fg_name, 6 AS fg_version, ticker, "timestamp", count(*) FILTER (WHERE dropped) AS late_ticks,
       CAST(avg(price) FILTER (WHERE NOT dropped) AS FLOAT) AS live_avg,
       max(price) FILTER (WHERE NOT dropped) AS live_max, min(price) FILTER (WHERE NOT dropped) AS live_min,
       CAST(avg(price) AS FLOAT) AS price_avg, max(price) AS price_max, min(price) AS price_min
FROM a GROUP BY fg_name, ticker, "timestamp" HAVING count(*) FILTER (WHERE dropped) > 0
"""

# Dropped pairs per horizon and candidate delay under hourly deliveries.
WATERMARK_SIZING_SQL = f"""
WITH t AS (
  SELECT ticker, epoch_us(ts) AS us, epoch_us(received_at) // 3600000000 AS d FROM ({_TICKS_WITH_ARRIVAL_SQL}) x
), dm AS (SELECT d, max(us) AS m FROM t GROUP BY d),
w AS (SELECT d, max(m) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM dm),
h AS ({_HORIZONS_SQL}),
a AS (
  SELECT h.fg_name, w.wm,
         (t.us // (h.slide_m * 60000000::BIGINT) + g.k) * (h.slide_m * 60000000::BIGINT) AS e
  FROM t JOIN w USING (d) CROSS JOIN h CROSS JOIN LATERAL generate_series(1, h.size_m // h.slide_m) AS g(k)
), c AS (SELECT * FROM (VALUES (0), (10), (30), (60), (120), (300), (900), (3600)) v(delay_s))
SELECT a.fg_name, c.delay_s, count(*) AS assignments,
       count(*) FILTER (WHERE a.e <= a.wm - c.delay_s * 1000000::BIGINT) AS dropped,
       count(*) FILTER (WHERE a.e <= a.wm - c.delay_s * 1000000::BIGINT) / count(*) AS dropped_share
FROM a CROSS JOIN c GROUP BY ALL
"""

# Dropped (tick, window) pairs and ticks per horizon under hourly deliveries.
WATERMARK_DROPPED_TICKS_SQL = f"""
WITH a AS ({_HOURLY_ASSIGNMENTS_SQL}), h AS ({_HORIZONS_SQL})
SELECT h.fg_name, coalesce(count(a.frame_id), 0) AS dropped, coalesce(count(DISTINCT a.frame_id), 0) AS late_ticks
FROM h LEFT JOIN a ON a.fg_name = h.fg_name AND a.dropped
GROUP BY h.fg_name
"""


def live_job(
    spark: SparkSession, base_dir: str, name: str, products: Sequence[str] | None = None, kind: type[LiveFeatureJob] = LiveFeatureJob
) -> LiveFeatureJob:
    specs = live_version_specs(read_table(spark, base_dir, "feature_specs"), LIVE_VERSION)
    partitions = state_partitions(spark, table_path(base_dir, "feed_frames"))
    return kind(
        spark, run_folder(spark, name), f"live_{name}_{uuid.uuid4().hex[:8]}", specs, products=products, state_partitions=partitions
    )


def landed_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed ``feed_frames`` table read as a stream."""
    return frame_stream(spark, stream_path(base_dir, "feed_frames"))


def _features(j: LiveFeatureJob) -> DataFrame:
    return j.features().select(*FEATURE_ROW)


@job
def feature_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole live job over the landed frames: decode, quarantine, three checked horizons."""
    j = live_job(spark, base_dir, "feature_stream_job")
    j.run_available(landed_frames(spark, base_dir))
    return _features(j)


@job
def stream_decode_to_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming decode of the landed frames into the shared tick table."""
    j = live_job(spark, base_dir, "stream_decode_to_ticks")
    q = j.start_decode(landed_frames(spark, base_dir), {"availableNow": True})
    q.awaitTermination()
    return j.ticks().select("frame_id", "ticker", "ts", "price")


@job
def stream_validation_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range-check totals observed on the live horizon streams, summed over micro-batches."""
    j = live_job(spark, base_dir, "stream_validation_metrics")
    j.run_available(landed_frames(spark, base_dir))
    return j.check_totals()


@job
def stream_online_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The online table that the live job keeps: the current row per table and ticker."""
    j = live_job(spark, base_dir, "stream_online_view")
    j.run_available(landed_frames(spark, base_dir), online=True)
    return j.online().select(*FEATURE_ROW)


@job
def stream_reject_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of rejected frames per reason, from the live quarantine."""
    j = live_job(spark, base_dir, "stream_reject_counts")
    q = j.start_decode(landed_frames(spark, base_dir), {"availableNow": True})
    q.awaitTermination()
    from tickfeatures.streaming.live import DECODED_SCHEMA

    rejects = spark.readStream.schema(DECODED_SCHEMA).parquet(j.decoded_path).where(F.col("outcome") == "reject")
    counts = rejects.groupBy("reason").agg(F.count("*").alias("frames"))
    out = f"{j.root}/reject_counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = (
        counts.writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", j.checkpoint("reject_counts")).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    schema = "reason string, frames bigint"
    return spark.read.schema(schema).parquet(out) if path_exists(spark, out) else spark.createDataFrame([], schema)


def run_in_two_deliveries(j: LiveFeatureJob, frames: DataFrame, second_from, online: bool = False) -> None:
    """Run the job on the frames received before ``second_from``, stop it, and resume it once the rest have landed."""
    landing = f"{j.root}/landing"
    rows = frames.select(*FRAME_SCHEMA.fieldNames())
    for part in (F.col("received_at") < F.lit(second_from), F.col("received_at") >= F.lit(second_from)):
        rows.where(part).write.mode("append").parquet(landing)
        resumed = replace(j)
        resumed.run_available(frame_stream(j.spark, landing), online)


@job
def stream_restart(spark: SparkSession, base_dir: str, restart_at=None) -> DataFrame:
    """Stop the live job after a first delivery and resume it from its checkpoint.

    Frames received before ``restart_at`` (default: the middle of the arrival
    span) land first; the job runs, stops, the rest land, and the job resumes.
    """
    frames = read_table(spark, base_dir, "feed_frames")
    j = live_job(spark, base_dir, "stream_restart")
    if restart_at is None:
        low, high = frames.agg(F.min("received_at"), F.max("received_at")).first()
        restart_at = low + (high - low) / 2 if low else datetime(1970, 1, 1, tzinfo=timezone.utc)
    run_in_two_deliveries(j, frames, restart_at)
    return _features(j)


@job
def run_live_job(
    spark: SparkSession, base_dir: str, products: Sequence[str] | None = (SUBSCRIBED_PRODUCT,), stop_at=SECOND_DELIVERY
) -> DataFrame:
    """The live job for chosen products, stopped once and resumed; ``online`` marks the rows that the online table holds.

    Frames received before ``stop_at`` are processed before the stop, the others after it.
    """
    j = live_job(spark, base_dir, "run_live_job", products)
    run_in_two_deliveries(j, read_table(spark, base_dir, "feed_frames"), stop_at, online=True)
    current = j.online().select("fg_name", "ticker", "timestamp", F.lit(True).alias("online"))
    return _features(j).join(current, ["fg_name", "ticker", "timestamp"], "left").select(
        *FEATURE_ROW, F.coalesce("online", F.lit(False)).alias("online")
    )


@job
def per_ticker_live_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live job with a clock per ticker: every closed window with its ticks in time and its late ones."""
    j = live_job(spark, base_dir, "per_ticker_live_job", kind=PerTickerFeatureJob)
    j.run_available(landed_frames(spark, base_dir))
    return j.window_counts().withColumn("fg_version", F.lit(LIVE_VERSION)).select(*FEATURE_ROW, "ticks", "late_ticks")


@job
def events_stream_price_5_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """5-minute event features as a stream: each window appended once, when the watermark closes it."""
    use_rocksdb_state(spark)
    folder = run_folder(spark, "events_stream_price_5_min")
    schema = spark.read.parquet(table_path(base_dir, "events")).schema
    events = spark.readStream.schema(schema).parquet(stream_path(base_dir, "events"))
    ticks = events_as_ticks(events).withWatermark("ts", WATERMARK_DELAY)
    rows = windows.window_features(ticks, LIVE_HORIZONS[0])
    with shuffle_partitions(spark, state_partitions(spark, table_path(base_dir, "events"))):
        q = (
            rows.writeStream.format("parquet").outputMode("append")
            .option("path", f"{folder}/table").option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True).start()
        )
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/table")


def hourly_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks with their delivery: the UTC hour in which they arrived, in hours since the epoch."""
    ticks = feed_ticks(spark, base_dir, extra=["received_at"]).where("received_at is not null")
    return ticks.withColumn("delivery", F.floor(F.unix_seconds("received_at") / 3600))


def hourly_history(spark: SparkSession, base_dir: str, ticks: DataFrame) -> DataFrame:
    """The live windows of hourly deliveries.

    The streams run once for what has landed; while nothing more lands, their table is read again.
    """
    landed = stored_version(spark, table_path(base_dir, "feed_frames"))
    path = f"{job_folder(spark, 'hourly_deliveries', base_dir)}/history-{landed}"
    if "_SUCCESS" not in files_in(spark, path):
        rows = deliveries.delivered_windows(ticks, run_folder(spark, "hourly_deliveries"))
        rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(deliveries.WINDOW_SCHEMA).parquet(path)


def _losses(spark: SparkSession, base_dir: str) -> DataFrame:
    ticks = materialize(hourly_ticks(spark, base_dir))
    return deliveries.with_losses(hourly_history(spark, base_dir, ticks), ticks)


@job
def stream_late_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live horizons when frames land one micro-batch per arrival hour, late ticks dropped."""
    history = hourly_history(spark, base_dir, hourly_ticks(spark, base_dir))
    return history.withColumn("fg_version", F.lit(LIVE_VERSION)).select(*FEATURE_ROW)


@job
def late_data_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the live history from all ticks; returns the windows that had lost late ones.

    The repaired history has one row per closed window, so a second repair
    changes nothing.
    """
    windows = _losses(spark, base_dir).withColumn("fg_version", F.lit(LIVE_VERSION))
    changes = ("late_ticks", "live_avg", "live_max", "live_min")
    repaired = kept_table(windows.select(*FEATURE_ROW, *changes), "late_data_repair", base_dir)
    return repaired.where("late_ticks > 0").select(*FEATURE_ROW[:4], *changes, *FEATURE_ROW[4:])


@job
def watermark_dropped_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per horizon, the (tick, window) pairs that the hourly streams dropped, and the ticks dropped from any window."""
    counts = _losses(spark, base_dir).groupBy("fg_name").agg(
        F.sum("late_ticks").alias("dropped"), F.sum("newly_late").alias("late_ticks")
    )
    names = spark.createDataFrame([(h.name,) for h in LIVE_HORIZONS], "fg_name string")
    return names.join(counts, "fg_name", "left").fillna(0)


@job
def watermark_sizing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of tick-to-window assignments lost at delays from zero to an hour, to choose the delay of a stream.

    Frames land in one delivery per arrival hour.
    """
    return delays.delay_trade_off(hourly_ticks(spark, base_dir))

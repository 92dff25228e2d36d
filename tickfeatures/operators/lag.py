"""Arrival lag of ticks: how far behind event time frames land."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfeatures.config import WATERMARK_DELAY_US
from tickfeatures.session import materialize

HOUR_US = 3_600_000_000
SECOND_US = 1_000_000


def with_lag(ticks: DataFrame) -> DataFrame:
    """Add ``lag_us = received_at - ts`` in microseconds (negative when early)."""
    return ticks.withColumn("lag_us", F.unix_micros("received_at") - F.unix_micros("ts"))


def arrival_lag_profile(ticks: DataFrame, late_us: int = WATERMARK_DELAY_US) -> DataFrame:
    """Per ticker and UTC hour of event time: ticks, late ticks, greatest lag."""
    t = with_lag(ticks)
    us = F.unix_micros("ts")
    hour = F.timestamp_micros(us - F.pmod(us, F.lit(HOUR_US)))
    return t.groupBy("ticker", hour.alias("hour_start")).agg(
        F.count("*").alias("ticks"),
        F.count_if(F.col("lag_us") > late_us).alias("late_ticks"),
        F.max("lag_us").alias("max_lag_us"),
    )


def lag_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of lag in seconds per ticker.

    ``percentile_approx`` keeps a mergeable sketch per ticker, so a hot
    ticker is summarised partially on every executor before the shuffle.  The
    rank error is at most ``n / accuracy``.
    """
    t = with_lag(ticks).withColumn("lag_s", F.col("lag_us") / F.lit(1e6))
    q = F.percentile_approx("lag_s", [0.5, 0.95, 0.99], accuracy)
    return t.groupBy("ticker").agg(F.count("*").alias("ticks"), q.alias("_q")).select(
        "ticker", "ticks",
        F.col("_q")[0].alias("lag_p50"), F.col("_q")[1].alias("lag_p95"), F.col("_q")[2].alias("lag_p99"),
    )


def max_event_time_before(arrivals: DataFrame) -> DataFrame:
    """For each distinct arrival instant ``r_us``: the greatest ``ts_us`` that arrived strictly earlier.

    A global running maximum in arrival order, computed without ordering all
    rows in one task.  Arrival instants are reduced to distinct values, then
    the maximum is carried down three levels - hours, seconds within an
    hour, microseconds within a second - each a window over a partition of
    bounded size (all hours; at most 3,600 seconds; at most 10^6 distinct
    instants).  The hour and second tables are small aggregates; adaptive
    execution measures them once materialised and broadcasts them when they
    fit, without computing them twice.  Returns ``r_us, before_us`` (null
    when nothing came earlier).
    """
    g = arrivals.groupBy("r_us").agg(F.max("ts_us").alias("_g")).withColumns(
        {"_h": F.col("r_us") - F.pmod("r_us", F.lit(HOUR_US)), "_s": F.col("r_us") - F.pmod("r_us", F.lit(SECOND_US))}
    )
    prior = Window.unboundedPreceding
    hours = g.groupBy("_h").agg(F.max("_g").alias("_hmax"))
    hours = hours.select("_h", F.max("_hmax").over(Window.orderBy("_h").rowsBetween(prior, -1)).alias("_before_h"))
    secs = g.groupBy("_h", "_s").agg(F.max("_g").alias("_smax"))
    secs = secs.select(
        "_h", "_s", F.max("_smax").over(Window.partitionBy("_h").orderBy("_s").rowsBetween(prior, -1)).alias("_before_s")
    )
    within = g.select(
        "r_us", "_h", "_s", F.max("_g").over(Window.partitionBy("_s").orderBy("r_us").rowsBetween(prior, -1)).alias("_before_r")
    )
    return (
        within.join(secs, ["_h", "_s"], "left")
        .join(hours, "_h", "left")
        .select("r_us", F.greatest("_before_h", "_before_s", "_before_r").alias("before_us"))
    )


def behind_seen(ticks: DataFrame, keep: Sequence[str] = ("frame_id", "ticker", "ts", "received_at")) -> DataFrame:
    """Every tick with how far it lies behind the greatest event time that arrived before it.

    ``ticks`` has ``ts``, ``received_at`` and the ``keep`` columns.  Returns
    ``keep`` plus ``ts_us``, ``r_us`` and ``behind_us`` (null for ticks of
    the earliest arrival instant).  The watermark of a stream is that greatest event time minus
    its delay, so a tick with ``behind_us`` over the delay misses windows
    already closed.  The ticks are read by several branches, so they are
    materialised once first.  The join on the arrival instant is left to
    adaptive execution, which splits an instant holding very many ticks
    (a delivery stamped once) over several tasks.
    """
    t = materialize(ticks.select(*keep, F.unix_micros("received_at").alias("r_us"), F.unix_micros("ts").alias("ts_us")))
    before = max_event_time_before(t.select("r_us", "ts_us"))
    return t.join(before, "r_us").withColumn("behind_us", F.col("before_us") - F.col("ts_us"))


def late_ticks(ticks: DataFrame, delay_us: int = WATERMARK_DELAY_US) -> DataFrame:
    """Ticks more than ``delay_us`` behind the greatest event time that arrived before them.

    ``ticks`` has ``frame_id, ticker, ts, received_at``.  Returns those
    columns plus ``behind_us``.
    """
    return behind_seen(ticks).where(F.col("behind_us") > delay_us).select(
        "frame_id", "ticker", "ts", "received_at", "behind_us"
    )


def late_tick_alerts(ticks: DataFrame, delay_us: int = WATERMARK_DELAY_US, min_share: float = 0.0) -> DataFrame:
    """Per ticker and UTC hour of event time holding late ticks: how many a watermark drops.

    A tick is late as in :func:`late_ticks`.  Returns ``ticker, hour_start,
    ticks, late_ticks, late_share, max_behind_us`` for every hour with at
    least one late tick and a late share above ``min_share``: the hours
    whose windows a stream with this delay leaves incomplete.  The counts are summed partially on every executor
    before the shuffle, so a hot ticker does not gather in one task.
    """
    late = F.col("behind_us") > delay_us
    hour = F.timestamp_micros(F.col("ts_us") - F.pmod("ts_us", F.lit(HOUR_US)))
    return (
        behind_seen(ticks, keep=["ticker"])
        .groupBy("ticker", hour.alias("hour_start"))
        .agg(
            F.count("*").alias("ticks"),
            F.count_if(late).alias("late_ticks"),
            F.max(F.when(late, F.col("behind_us"))).alias("max_behind_us"),
        )
        .where(F.col("late_ticks") > 0)
        .select(
            "ticker", "hour_start", "ticks", "late_ticks",
            (F.col("late_ticks") / F.col("ticks")).alias("late_share"), "max_behind_us",
        )
        .where(F.col("late_share") > min_share)
    )

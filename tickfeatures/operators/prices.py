"""Prices of a window that a burst of ticks or a stray price hardly moves.

:func:`time_weighted_prices` weights each price by how long it held, and
:func:`price_percentiles` reads the median and outer percentiles from mergeable
sketches.  Both reduce ticks to one row a minute first, so no ticker gathers in
one task, and windows of any horizon are put together from minutes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfeatures.config import LIVE_HORIZONS, MINUTE_US, Horizon
from tickfeatures.functions.columns import minute_start_micros
from tickfeatures.operators.windows import tagged_window_ends
from tickfeatures.session import materialize

# Items kept by a sketch: rank errors stay well below 1 %.
SKETCH_SIZE = 1000


def minute_holds(ticks: DataFrame) -> DataFrame:
    """``ticker, minute_start, ticks, first_us, last_price, area`` for every minute with ticks.

    ``area`` adds up price times microseconds from the minute's first tick to its end.  Among ticks of one instant that of
    the greatest ``frame_id`` holds.
    """
    us = F.unix_micros("ts")
    in_order = Window.partitionBy("ticker", "minute_start").orderBy("us", "frame_id")
    t = ticks.select("ticker", "frame_id", F.col("price").cast("double").alias("price"), us.alias("us"), minute_start_micros("ts").alias("minute_start"))
    until = F.coalesce(F.lead("us").over(in_order), F.col("minute_start") + MINUTE_US)
    return t.withColumn("held", F.col("price") * (until - F.col("us"))).groupBy("ticker", "minute_start").agg(
        F.count("*").alias("ticks"), F.min("us").alias("first_us"),
        F.max_by("price", F.struct("us", "frame_id")).alias("last_price"), F.sum("held").alias("area"),
    )


def time_weighted_prices(ticks: DataFrame, horizons: Iterable[Horizon] = LIVE_HORIZONS) -> DataFrame:
    """``fg_name, ticker, timestamp, price_twa, ticks, covered_us`` for every window from a ticker's first to its last.

    ``ticks`` has ``frame_id, ticker, ts, price``.  A price holds until the next tick, however far; windows without ticks
    have a row too.  ``covered_us`` is the part of the window since the ticker's first tick.
    """
    hs = list(horizons)
    by_minute = Window.partitionBy("ticker").orderBy("minute_start")
    longest = max(h.size_us for h in hs)
    # One row a minute, read by both branches below.
    rows = materialize(minute_holds(ticks)).withColumns({
        "carried": F.lag("last_price").over(by_minute),
        "next": F.coalesce(F.lead("minute_start").over(by_minute), F.col("minute_start") + longest),
        "last_minute": F.max("minute_start").over(Window.partitionBy("ticker")),
    })
    since = F.col("first_us") - F.col("minute_start")
    busy = rows.select(
        "ticker", "last_minute", "ticks",
        (F.col("area") + F.coalesce(F.col("carried") * since, F.lit(0.0))).alias("area"),
        F.when(F.col("carried").isNull(), MINUTE_US - since).otherwise(MINUTE_US).alias("covered_us"),
        F.inline(tagged_window_ends(F.col("minute_start"), MINUTE_US, hs)),
    ).drop("first")
    quiet = rows.withColumn("start", F.col("minute_start") + MINUTE_US).where(F.col("next") > F.col("start")).select(
        "ticker", "last_minute", "last_price", F.inline(F.concat(*[_overlaps(F.col("start"), F.col("next"), h) for h in hs]))
    ).select(
        "ticker", "last_minute", F.lit(0).cast("long").alias("ticks"), (F.col("last_price") * F.col("covered_us")).alias("area"),
        "covered_us", "fg_name", "timestamp",
    )
    last_end = F.create_map(*[
        x for h in hs for x in (F.lit(h.name), F.col("last_minute") + h.size_us - F.pmod(F.col("last_minute") + h.size_us, F.lit(h.slide_us)))
    ])
    return (
        busy.unionByName(quiet)
        .where(F.col("timestamp") <= last_end[F.col("fg_name")])
        .groupBy("fg_name", "ticker", "timestamp")
        .agg(
            (F.sum("area") / F.sum("covered_us")).cast("float").alias("price_twa"),
            F.sum("ticks").alias("ticks"), F.sum("covered_us").alias("covered_us"),
        )
    )


def _overlaps(start: Column, end: Column, horizon: Horizon) -> Column:
    """``(fg_name, timestamp, covered_us)`` of every window that a span without ticks overlaps, and by how much."""
    slide = F.lit(horizon.slide_us)
    last = end + (horizon.size_us - 1)
    ends = F.sequence(start - F.pmod(start, slide) + slide, last - F.pmod(last, slide), slide)
    return F.transform(ends, lambda e: F.struct(
        F.lit(horizon.name).alias("fg_name"), e.alias("timestamp"),
        (F.least(e, end) - F.greatest(e - horizon.size_us, start)).alias("covered_us"),
    ))


def minute_sketches(ticks: DataFrame) -> DataFrame:
    """``ticker, minute_start, ticks, prices``: a mergeable sketch of each minute's prices."""
    return ticks.groupBy("ticker", minute_start_micros("ts").alias("minute_start")).agg(
        F.count("*").alias("ticks"), F.kll_sketch_agg_float("price", SKETCH_SIZE).alias("prices")
    )


def price_percentiles(
    sketches: DataFrame, horizons: Iterable[Horizon] = LIVE_HORIZONS, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """``fg_name, ticker, timestamp, ticks`` and ``price_pNN`` for each percentile, from :func:`minute_sketches`.

    Every percentile is the price of a tick in the window.
    """
    merged = (
        sketches.select("ticker", "ticks", "prices", F.inline(tagged_window_ends(F.col("minute_start"), MINUTE_US, horizons)))
        .groupBy("fg_name", "ticker", "timestamp")
        .agg(F.sum("ticks").alias("ticks"), F.kll_merge_agg_float("prices", SKETCH_SIZE).alias("prices"))
    )
    values = [F.kll_sketch_get_quantile_float("prices", F.lit(p / 100)).alias(f"price_p{p:02d}") for p in percentiles]
    return merged.select("fg_name", "ticker", "timestamp", "ticks", *values)

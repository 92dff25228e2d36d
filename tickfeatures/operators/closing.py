"""When the live stream closed each window, and what was in it then.

A stream closes a window as soon as the greatest event time that has arrived,
less the watermark delay, reaches its end.  From the arrival times of stored
ticks the same instants follow in batch, so that any past state of the online
table can be told without having kept it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfeatures.config import LIVE_HORIZONS, MINUTE_US, WATERMARK_DELAY_US, Horizon
from tickfeatures.functions.columns import minute_start_micros
from tickfeatures.operators import windows
from tickfeatures.operators.joins import small_side
from tickfeatures.session import materialize


def closing_times(
    ticks: DataFrame, horizons: Iterable[Horizon] = LIVE_HORIZONS, delay_us: int = WATERMARK_DELAY_US, keys: Sequence[str] = ()
) -> DataFrame:
    """``(*keys, end, closed_us)``: the first arrival that closes windows ending at ``end``, null if none has yet.

    ``ticks`` has ``minute_start``, ``ts_us`` and ``r_us``, the arrival: anything that puts ticks in order.  With ``keys``,
    each key has a clock of its own.  Has a row for every minute at which a window with ticks ends.  Ticks are reduced to
    one row a minute before anything is put in order, half a million rows a year.
    """
    reached = F.col("ts_us") - delay_us
    firsts = ticks.groupBy(*keys, (reached - F.pmod(reached, F.lit(MINUTE_US))).alias("end")).agg(F.min("r_us").alias("first_us"))
    ends = ticks.select(*keys, "minute_start").distinct().select(
        *keys, F.explode(F.array_distinct(windows.tagged_window_ends(F.col("minute_start"), MINUTE_US, horizons)["timestamp"])).alias("end")
    ).distinct()
    marks = firsts.join(ends.withColumn("wanted", F.lit(True)), [*keys, "end"], "full")
    later = Window.partitionBy(*keys).orderBy(F.desc("end")).rowsBetween(Window.unboundedPreceding, 0)
    return marks.select(*keys, "end", F.min("first_us").over(later).alias("closed_us"), "wanted").where("wanted").drop("wanted")


def closed_windows(ticks: DataFrame, horizons: Iterable[Horizon] = LIVE_HORIZONS, delay_us: int = WATERMARK_DELAY_US) -> DataFrame:
    """Every closed window as the live stream wrote it, with the arrival instant ``closed_at`` that closed it.

    ``ticks`` has ``ticker, ts, price, received_at``.  Ticks that arrive after a window has closed are not in it.
    Returns ``fg_name, ticker, timestamp, price_avg, price_max, price_min, closed_at``.
    """
    hs = list(horizons)
    t = materialize(ticks.select(
        "ticker", "ts", "price", minute_start_micros("ts").alias("minute_start"),
        F.unix_micros("ts").alias("ts_us"), F.unix_micros("received_at").alias("r_us"),
    ))
    closings = small_side(materialize(closing_times(t, hs, delay_us)))
    own_minute = F.col("minute_start") + MINUTE_US == F.col("end")
    timed = t.join(closings, own_minute, "left")
    # Later windows close later: a tick in time for the minute's own end is in time for all its windows.
    late = F.coalesce(F.col("r_us") > F.col("closed_us"), F.lit(False))
    in_time = windows.minute_partials(timed.where(~late)).select(
        "ticker", F.inline(windows.tagged_window_ends(F.col("minute_start"), MINUTE_US, hs)),
        "tick_count", "price_sum", "price_max", "price_min",
    ).drop("first")
    price = F.col("price")
    some = (
        timed.where(late).select(
            "ticker", "r_us", F.inline(windows.tagged_window_ends(F.col("minute_start"), MINUTE_US, hs)),
            F.lit(1).cast("long").alias("tick_count"), price.cast("double").alias("price_sum"),
            price.alias("price_max"), price.alias("price_min"),
        )
        .join(closings, F.col("timestamp") == F.col("end"))
        .where(F.coalesce(F.col("r_us") <= F.col("closed_us"), F.lit(True)))
        .select(in_time.columns)
    )
    merged = in_time.unionByName(some).groupBy("fg_name", "ticker", "timestamp").agg(
        (F.sum("price_sum") / F.sum("tick_count")).cast("float").alias("price_avg"),
        F.max("price_max").alias("price_max"), F.min("price_min").alias("price_min"),
    )
    return merged.join(closings.where("closed_us is not null"), F.col("timestamp") == F.col("end")).select(
        "fg_name", "ticker", "timestamp", *windows.VALUE_COLUMNS, F.timestamp_micros("closed_us").alias("closed_at")
    )

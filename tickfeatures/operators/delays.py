"""How long a stream should wait for late ticks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfeatures.config import LIVE_HORIZONS, MINUTE_US, Horizon
from tickfeatures.functions.columns import minute_start_micros
from tickfeatures.operators.windows import tagged_window_ends
from tickfeatures.session import materialize

# Watermark delays compared, in seconds.
CANDIDATE_DELAYS_S = (0, 10, 30, 60, 120, 300, 900, 3600)


def delay_trade_off(
    ticks: DataFrame, horizons: Sequence[Horizon] = LIVE_HORIZONS, delays_s: Sequence[int] = CANDIDATE_DELAYS_S
) -> DataFrame:
    """Ticks that arrive too late for their windows, per horizon and watermark delay.

    A longer delay loses fewer ticks but holds every window open longer.  ``ticks`` has ``ticker, ts, delivery``; a tick
    misses a window whose end lies at least the delay behind the greatest event time of earlier deliveries.  Ticks are
    counted per minute before their windows are listed, and all delays are compared in one pass.  Returns ``fg_name,
    delay_s, assignments, dropped, dropped_share``, where an assignment is a tick in one of its windows.
    """
    minutes = materialize(
        ticks.groupBy("ticker", minute_start_micros("ts").alias("minute_start"), "delivery")
        .agg(F.count("*").alias("ticks"), F.max(F.unix_micros("ts")).alias("newest"))
    )
    earlier = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
    seen = minutes.groupBy("delivery").agg(F.max("newest").alias("newest")).select(
        "delivery", F.max("newest").over(earlier).alias("seen")
    )
    assigned = minutes.join(seen, "delivery").select(
        "ticks", "seen", F.inline(tagged_window_ends(F.col("minute_start"), MINUTE_US, list(horizons)))
    )
    behind = F.col("seen") - F.col("timestamp")
    per_horizon = assigned.groupBy("fg_name").agg(
        F.sum("ticks").alias("assignments"),
        *[F.sum(F.when(behind >= d * 1_000_000, F.col("ticks")).otherwise(0)).alias(f"d{d}") for d in delays_s],
    )
    pairs = ", ".join(f"{d}, d{d}" for d in delays_s)
    return per_horizon.select("fg_name", "assignments", F.expr(f"stack({len(delays_s)}, {pairs}) AS (delay_s, dropped)")).select(
        "fg_name", "delay_s", "assignments", "dropped", (F.col("dropped") / F.col("assignments")).alias("dropped_share")
    )

"""Price candles with traded volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfeatures.config import MINUTE_US
from tickfeatures.functions.columns import epoch_micros

CANDLE_MINUTES = (5, 10, 60)


def candles(ticks: DataFrame, lengths: Sequence[int] = CANDLE_MINUTES) -> DataFrame:
    """Open, high, low, close, ticks, volume and volume-weighted price per ticker and candle.

    ``ticks`` has ``tick_id, ticker, ts, price, size``.  Candles of one length
    follow each other without overlap, from the epoch on; one without ticks
    gives no row.  Ticks are reduced once, to candles of the greatest common
    length, and these are merged into the longer ones.  Among ticks of one
    instant the smaller ``tick_id`` is the earlier.
    """
    shortest = next(m for m in range(min(lengths), 0, -1) if all(n % m == 0 for n in lengths))
    price, size = F.col("price").cast("double"), F.col("size")
    place = F.struct(F.col("ts"), F.col("tick_id"), F.col("price"))
    us = epoch_micros("ts")
    short = ticks.groupBy("ticker", (us - F.pmod(us, F.lit(shortest * MINUTE_US))).alias("start")).agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.count("*").alias("ticks"), F.sum(size).alias("volume"), F.sum(price * size).alias("traded"),
    )
    merged = (
        short.withColumn("minutes", F.explode(F.array(*[F.lit(n) for n in lengths])))
        .groupBy("minutes", "ticker", (F.col("start") - F.pmod("start", F.col("minutes") * F.lit(MINUTE_US).cast("long"))).alias("candle_start"))
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
             F.sum("ticks").alias("ticks"), F.sum("volume").alias("volume"), F.sum("traded").alias("traded"))
    )
    return merged.select(
        "minutes", "ticker", "candle_start", F.col("first.price").alias("open"), "high", "low",
        F.col("last.price").alias("close"), "ticks", "volume",
        F.when(F.col("volume") != 0, F.col("traded") / F.col("volume")).alias("vwap"),
    )

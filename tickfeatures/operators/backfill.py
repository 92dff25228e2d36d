"""Archived tick exports: cleaning, accounting and comparison with live rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfeatures.functions.columns import normalise_ticker

BACKFILL_OUTCOMES = ("repeat", "null_ts", "null_price", "bad_price", "used")


def _outcome() -> F.Column:
    p = F.col("price")
    return (
        F.when(F.col("ts").isNull(), "null_ts")
        .when(p.isNull(), "null_price")
        .when(F.isnan(p) | (F.abs(p) == F.lit(float("inf"))), "bad_price")
        .otherwise("used")
    )


def backfill_ticks(export: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Valid archived ticks, one per ``tick_id``: ``tick_id, ticker, ts, price`` and the columns ``extra``.

    Null times and prices, NaN and infinite prices are set aside; zero and
    negative prices are kept.  The ticker is trimmed and lower-cased.  Rows of
    one ``tick_id`` are copies, so they are equal and one of them is kept.
    """
    return (
        export.where(_outcome() == "used")
        .select("tick_id", normalise_ticker("ticker").alias("ticker"), "ts", "price", *extra)
        .distinct()
    )


def tick_quality(export: DataFrame) -> DataFrame:
    """Outcome of every export row: ``outcome, rows``; rows add up to the table.

    Of the ``c`` rows of one ``tick_id``, ``c - 1`` are repeats and the
    remaining one gets the first failing check, else ``used``.
    """
    per_tick = export.groupBy("tick_id").agg(
        F.count("*").alias("_n"), F.first("ts").alias("ts"), F.first("price").alias("price")
    )
    outcomes = per_tick.select(
        F.explode(
            F.array(
                F.struct(F.lit("repeat").alias("outcome"), (F.col("_n") - 1).alias("rows")),
                F.struct(_outcome().alias("outcome"), F.lit(1).cast("long").alias("rows")),
            )
        ).alias("o")
    ).select("o.*")
    return outcomes.groupBy("outcome").agg(F.sum("rows").alias("rows")).where(F.col("rows") > 0)


def ticker_normalisation(export: DataFrame) -> DataFrame:
    """Raw tickers that differ from their normalised key: ``raw, normalised, rows``."""
    return (
        export.groupBy(F.col("ticker").alias("raw"))
        .agg(F.count("*").alias("rows"))
        .withColumn("normalised", normalise_ticker("raw"))
        .where(F.col("raw") != F.col("normalised"))
        .select("raw", "normalised", "rows")
    )


def compare_features(backfill: DataFrame, live: DataFrame) -> DataFrame:
    """Backfilled against live rows on ``fg_name, ticker, timestamp``; only keys on both sides.

    A plain equi-join of the two feature sets, which are far smaller than the
    ticks behind them; adaptive execution splits skewed keys.
    """
    keys = ["fg_name", "ticker", "timestamp"]
    b = backfill.select(*keys, F.col("price_avg").alias("backfill_avg"))
    lv = live.select(*keys, F.col("price_avg").alias("live_avg"))
    return b.join(lv, keys).withColumn(
        "abs_diff", F.abs(F.col("backfill_avg").cast("double") - F.col("live_avg").cast("double"))
    )

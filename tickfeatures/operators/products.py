"""Ticks checked against the product list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfeatures.functions.columns import minute_start_micros
from tickfeatures.operators.joins import small_side


def _keyed_products(products: DataFrame, *cols: str) -> DataFrame:
    return products.select(F.lower("product_id").alias("ticker"), *cols)


def ticks_after_delisting(ticks: DataFrame, products: DataFrame) -> DataFrame:
    """Per ticker, ticks of unknown products or at or after the delisting time.

    Returns ``ticker, status (unknown or delisted), ticks, first_ts, last_ts``.
    """
    p = _keyed_products(products, "delisted_at").withColumn("_known", F.lit(True))
    joined = ticks.join(small_side(p), "ticker", "left")
    status = (
        F.when(F.col("_known").isNull(), "unknown")
        .when(F.col("delisted_at").isNotNull() & (F.col("ts") >= F.col("delisted_at")), "delisted")
    )
    return (
        joined.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .groupBy("ticker", "status")
        .agg(F.count("*").alias("ticks"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def quote_currency_minute_activity(ticks: DataFrame, products: DataFrame) -> DataFrame:
    """Ticks and distinct active products per quote currency and UTC minute."""
    p = _keyed_products(products, "quote_currency")
    return (
        ticks.join(small_side(p), "ticker", "inner")
        .groupBy("quote_currency", minute_start_micros("ts").alias("minute_start"))
        .agg(F.count("*").alias("ticks"), F.count_distinct("ticker").alias("products"))
    )

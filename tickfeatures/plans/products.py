"""Feed ticks checked against the product list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickfeatures.operators import products
from tickfeatures.plans import job
from tickfeatures.plans.feed import DECODE_TICKS_SQL, feed_ticks
from tickfeatures.sources.tables import read_table

# Ticks of unknown products or at or after delisting, per ticker.
TICKS_AFTER_DELISTING_SQL = f"""
WITH t AS ({DECODE_TICKS_SQL}),
j AS (
  SELECT t.*, CASE WHEN p.product_id IS NULL THEN 'unknown'
                   WHEN p.delisted_at IS NOT NULL AND t.ts >= p.delisted_at THEN 'delisted' END AS status
  FROM t LEFT JOIN products p ON lower(p.product_id) = t.ticker
)
SELECT ticker, status, count(*) AS ticks, min(ts) AS first_ts, max(ts) AS last_ts
FROM j WHERE status IS NOT NULL GROUP BY ALL
"""

# Ticks and distinct products per quote currency and minute.
QUOTE_CURRENCY_MINUTE_ACTIVITY_SQL = f"""
SELECT p.quote_currency, (epoch_us(t.ts) // 60000000) * 60000000 AS minute_start,
       count(*) AS ticks, count(DISTINCT t.ticker) AS products
FROM ({DECODE_TICKS_SQL}) t JOIN products p ON lower(p.product_id) = t.ticker
GROUP BY ALL
"""


@job
def ticks_after_delisting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks for products unknown to the product list or already delisted."""
    return products.ticks_after_delisting(feed_ticks(spark, base_dir), read_table(spark, base_dir, "products"))


@job
def quote_currency_minute_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tick count and active products per quote currency and minute."""
    return products.quote_currency_minute_activity(
        feed_ticks(spark, base_dir), read_table(spark, base_dir, "products")
    )

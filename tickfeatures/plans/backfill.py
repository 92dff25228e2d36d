"""Backfill from the archived tick export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfeatures.config import LIVE_HORIZONS
from tickfeatures.operators import backfill, windows
from tickfeatures.operators.candles import candles as candle_rows
from tickfeatures.plans import job
from tickfeatures.plans.horizons import ALL_HORIZONS_SQL, three_horizons_sql
from tickfeatures.session import materialize
from tickfeatures.sources.tables import read_table

# Valid archived ticks, one per tick_id, with the normalised ticker.
BACKFILL_TICKS_SQL = """
SELECT DISTINCT ON (tick_id) tick_id, lower(trim(ticker)) AS ticker, ts, price
FROM tick_backfill
WHERE ts IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND isfinite(price)
"""

# Candles over valid archived ticks of finite, non-negative size.
CANDLES_SQL = """
WITH t AS (
  SELECT DISTINCT ON (tick_id) tick_id, lower(trim(ticker)) AS ticker, epoch_us(ts) AS us, price, size
  FROM tick_backfill
  WHERE ts IS NOT NULL AND price IS NOT NULL AND isfinite(price) AND isfinite(size) AND size >= 0
)
SELECT m.minutes, ticker, us // (m.minutes * 60000000::BIGINT) * (m.minutes * 60000000::BIGINT) AS candle_start,
       arg_min(price, (us, tick_id)) AS open, max(price) AS high, min(price) AS low, arg_max(price, (us, tick_id)) AS close,
       count(*) AS ticks, sum(size) AS volume,
       CASE WHEN sum(size) <> 0 THEN sum(price::DOUBLE * size) / sum(size) END AS vwap
FROM t CROSS JOIN (VALUES (5), (10), (60)) m(minutes) GROUP BY ALL
"""

# Outcome of every archived row.
BACKFILL_TICK_QUALITY_SQL = """
WITH t AS (SELECT tick_id, count(*) AS n, any_value(ts) AS ts, any_value(price) AS price
           FROM tick_backfill GROUP BY tick_id),
o AS (
  SELECT 'repeat' AS outcome, n - 1 AS rows FROM t
  UNION ALL
  SELECT CASE WHEN ts IS NULL THEN 'null_ts' WHEN price IS NULL THEN 'null_price'
              WHEN isnan(price) OR NOT isfinite(price) THEN 'bad_price' ELSE 'used' END, 1 FROM t
)
SELECT outcome, sum(rows)::BIGINT AS rows FROM o GROUP BY outcome HAVING sum(rows) > 0
"""

# Raw tickers that differ from their normalised form.
BACKFILL_TICKER_NORMALISATION_SQL = """
SELECT ticker AS raw, lower(trim(ticker)) AS normalised, count(*) AS rows
FROM tick_backfill GROUP BY ticker HAVING ticker <> lower(trim(ticker))
"""


# Three horizons over the valid archived ticks.
BACKFILL_FEATURES_SQL = three_horizons_sql(BACKFILL_TICKS_SQL)

# Backfilled and live averages on the keys both sides have.
BACKFILL_VS_LIVE_DIFF_SQL = f"""
SELECT b.fg_name, b.ticker, b."timestamp", b.price_avg AS backfill_avg, l.price_avg AS live_avg,
       abs(CAST(b.price_avg AS DOUBLE) - CAST(l.price_avg AS DOUBLE)) AS abs_diff
FROM ({BACKFILL_FEATURES_SQL}) b JOIN ({ALL_HORIZONS_SQL}) l USING (fg_name, ticker, "timestamp")
"""


@job
def export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archived tick export."""
    return read_table(spark, base_dir, "tick_backfill")


@job
def archive_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid archived ticks."""
    return backfill.backfill_ticks(export(spark, base_dir))


@job
def candles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price candles of 5, 10 and 60 minutes with traded volume, from the archive."""
    ticks = backfill.backfill_ticks(export(spark, base_dir), extra=["size"])
    return candle_rows(ticks.where((F.col("size") >= 0) & (F.col("size") < float("inf"))))


@job
def backfill_tick_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every archived row accounted for: used, or set aside and why."""
    return backfill.tick_quality(export(spark, base_dir))


@job
def backfill_ticker_normalisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived ticker spellings merged into a normalised series key."""
    return backfill.ticker_normalisation(export(spark, base_dir))


@job
def backfill_vs_live_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfilled against live features where archive and feed overlap.

    Both sides are reduced to minutes first, and only minutes that can share a
    window with the other side are built into windows.
    """
    from tickfeatures.plans.feed import feed_ticks

    archived = materialize(windows.minute_partials(archive_ticks(spark, base_dir)))
    live = materialize(windows.minute_partials(feed_ticks(spark, base_dir)))
    longest = max(h.size_us for h in LIVE_HORIZONS)
    begin = live.agg(F.min("minute_start")).first()[0] or 0
    end = archived.agg(F.max("minute_start")).first()[0] or 0
    return backfill.compare_features(
        windows.rollup_horizons(archived.where(F.col("minute_start") > begin - longest)),
        windows.rollup_horizons(live.where(F.col("minute_start") < end + longest)),
    )

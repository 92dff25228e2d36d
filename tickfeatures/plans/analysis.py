"""Studies for those who train models or trade on the features."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfeatures.config import LIVE_HORIZONS
from tickfeatures.operators import analysis, windows
from tickfeatures.plans import job
from tickfeatures.plans.backfill import BACKFILL_FEATURES_SQL, BACKFILL_TICKS_SQL, archive_ticks
from tickfeatures.plans.horizons import ALL_HORIZONS_SQL, all_horizons

# Features up to here are the archive's, later ones those of the live feed.
LIVE_SINCE = datetime(2024, 3, 4, tzinfo=timezone.utc)

# Greatest distance between the running shares of archived and live values, per live day.
FEATURE_DRIFT_SQL = f"""
WITH s AS (SELECT epoch_us(TIMESTAMPTZ '2024-03-04 00:00:00+00') AS s),
a AS (UNPIVOT (SELECT fg_name, ticker, price_avg, price_max, price_min FROM ({BACKFILL_FEATURES_SQL}), s WHERE "timestamp" <= s)
      ON price_avg, price_max, price_min INTO NAME feature VALUE v),
l AS (UNPIVOT (SELECT fg_name, ticker, CAST(make_timestamp("timestamp") AS DATE) AS day, price_avg, price_max, price_min
               FROM ({ALL_HORIZONS_SQL}), s WHERE "timestamp" > s)
      ON price_avg, price_max, price_min INTO NAME feature VALUE v),
n AS (SELECT fg_name, ticker, feature, count(*) AS archived_rows FROM a GROUP BY ALL),
d AS (SELECT fg_name, ticker, feature, day, count(*) AS live_rows FROM l GROUP BY ALL),
u AS (
  SELECT fg_name, ticker, feature, day, archived_rows, live_rows, v, 1 AS archived, 0 AS live
  FROM a JOIN n USING (fg_name, ticker, feature) JOIN d USING (fg_name, ticker, feature)
  UNION ALL
  SELECT fg_name, ticker, feature, day, archived_rows, live_rows, v, 0, 1
  FROM l JOIN n USING (fg_name, ticker, feature) JOIN d USING (fg_name, ticker, feature, day)
), c AS (
  SELECT *, sum(archived) OVER w / archived_rows - sum(live) OVER w / live_rows AS apart
  FROM u WINDOW w AS (PARTITION BY fg_name, ticker, feature, day ORDER BY v)
)
SELECT fg_name, ticker, feature, day, archived_rows, live_rows, max(abs(apart)) AS drift FROM c GROUP BY ALL
"""

# Correlation of hourly returns, each price looked up at every full hour.
PRICE_CORRELATION_SQL = f"""
WITH t AS (SELECT ticker, tick_id, epoch_us(ts) AS us, CAST(price AS DOUBLE) AS price FROM ({BACKFILL_TICKS_SQL})),
h AS (SELECT unnest(range(min(us) // 3600000000, max(us) // 3600000000 + 1)) AS hour FROM t),
b AS (SELECT ticker, us, arg_max(price, tick_id) AS price FROM t GROUP BY ALL),
g AS (SELECT k.ticker, h.hour, h.hour * 3600000000 AS us FROM h CROSS JOIN (SELECT DISTINCT ticker FROM t) k),
p AS (SELECT g.ticker, g.hour, b.price FROM g ASOF JOIN b ON g.ticker = b.ticker AND g.us >= b.us),
r AS (SELECT x.ticker, x.hour, x.price / y.price - 1 AS r FROM p x JOIN p y ON x.ticker = y.ticker AND y.hour = x.hour - 1
      WHERE x.price > 0 AND y.price > 0)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS hours,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM r a JOIN r b ON a.hour = b.hour AND a.ticker < b.ticker GROUP BY ALL HAVING count(*) >= 2
"""

# Purchases while the 10-minute average exceeds the 60-minute one, each at the first tick after its decision.
PRICE_BACKTEST_SQL = f"""
WITH f AS ({BACKFILL_FEATURES_SQL}), t AS ({BACKFILL_TICKS_SQL}),
d AS (
  SELECT ticker, a."timestamp", a.price_avg > b.price_avg AS hold
  FROM f a JOIN f b USING (ticker, "timestamp")
  WHERE a.fg_name = 'eth_usd_price_10_min' AND b.fg_name = 'eth_usd_price_60_min'
), c AS (
  SELECT * FROM d QUALIFY hold <> coalesce(lag(hold) OVER (PARTITION BY ticker ORDER BY "timestamp"), false)
), e AS (
  SELECT c.ticker, c."timestamp", c.hold, t.ts, t.price
  FROM c JOIN t ON t.ticker = c.ticker AND epoch_us(t.ts) >= c."timestamp"
  QUALIFY row_number() OVER (PARTITION BY c.ticker, c."timestamp" ORDER BY t.ts, t.tick_id) = 1
), s AS (
  SELECT *, lead(ts) OVER w AS sold_at, lead(price) OVER w AS sell_price FROM e WINDOW w AS (PARTITION BY ticker ORDER BY "timestamp")
)
SELECT ticker, ts AS bought_at, price AS buy_price, sold_at, sell_price,
       CASE WHEN price > 0 THEN CAST(sell_price AS DOUBLE) / CAST(price AS DOUBLE) - 1 END AS gain
FROM s WHERE hold
"""


@job
def feature_drift(spark: SparkSession, base_dir: str, since: datetime = LIVE_SINCE) -> DataFrame:
    """Per day, how far each ticker's live features lie from the archived ones that models were trained on."""
    since_us = int(since.timestamp()) * 1_000_000
    archived = windows.rollup_horizons(windows.minute_partials(archive_ticks(spark, base_dir)))
    live = all_horizons(spark, base_dir)
    return analysis.feature_drift(archived.where(F.col("timestamp") <= since_us), live.where(F.col("timestamp") > since_us))


@job
def price_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which tickers move together: the correlation of their hourly returns in the archive."""
    return analysis.price_correlations(archive_ticks(spark, base_dir))


@job
def price_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trade, and its gain, had a ticker been held while its 10-minute average price exceeded the 60-minute one."""
    return analysis.crossing_trades(archive_ticks(spark, base_dir), *LIVE_HORIZONS[1:])

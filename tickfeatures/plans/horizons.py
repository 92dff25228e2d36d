"""Window features computed from the feed frames, as batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfeatures.config import LIVE_VERSION, LIVE_HORIZONS, Horizon
from tickfeatures.operators import prices, windows
from tickfeatures.plans import job
from tickfeatures.plans.feed import DECODE_TICKS_SQL, feed_ticks
from tickfeatures.session import kept_table
from tickfeatures.sources.tables import read_table

H5, H10, H60 = LIVE_HORIZONS


def window_sql(ticks_sql: str, size_minutes: int, slide_minutes: int, key: str = "ticker") -> str:
    """DuckDB statement of sliding window features over a tick query.

    Each tick is assigned to the ``size / slide`` windows ending after it; the
    size must be a multiple of the slide.
    """
    slide_us = slide_minutes * 60_000_000
    n = size_minutes // slide_minutes
    return f"""
WITH t AS (SELECT {key}, epoch_us(ts) AS us, price FROM ({ticks_sql}) x)
SELECT {key}, (us // {slide_us} + k) * {slide_us} AS "timestamp",
       CAST(avg(price) AS FLOAT) AS price_avg, max(price) AS price_max, min(price) AS price_min
FROM t CROSS JOIN generate_series(1, {n}) AS g(k)
GROUP BY ALL
"""


def three_horizons_sql(ticks_sql: str) -> str:
    """DuckDB statement of the three live horizons over a tick query, tagged name and version 6."""
    parts = [
        f"SELECT '{n}' AS fg_name, 6 AS fg_version, * FROM ({window_sql(ticks_sql, w, sl)})"
        for n, w, sl in (("eth_usd_price_5_min", 5, 1), ("eth_usd_price_10_min", 10, 5), ("eth_usd_price_60_min", 60, 10))
    ]
    return "\nUNION ALL\n".join(parts)


# Window features of the decoded feed ticks for each live horizon.
PRICE_5_MIN_SQL = window_sql(DECODE_TICKS_SQL, 5, 1)
PRICE_10_MIN_SQL = window_sql(DECODE_TICKS_SQL, 10, 5)
PRICE_60_MIN_SQL = window_sql(DECODE_TICKS_SQL, 60, 10)

# The three horizons tagged by feature table name.
ALL_HORIZONS_SQL = f"""
SELECT 'eth_usd_price_5_min' AS fg_name, * FROM ({PRICE_5_MIN_SQL})
UNION ALL SELECT 'eth_usd_price_10_min', * FROM ({PRICE_10_MIN_SQL})
UNION ALL SELECT 'eth_usd_price_60_min', * FROM ({PRICE_60_MIN_SQL})
"""

# 5-minute features with the constant nested events list.
NESTED_EVENTS_COLUMN_SQL = f"""
SELECT *, [{{'sku': 'sku-1', 'timestamp': CAST(123 AS BIGINT)}}] AS events FROM ({PRICE_5_MIN_SQL}) f
"""

# One-minute partial aggregates of the decoded ticks.
MINUTE_PARTIALS_SQL = f"""
SELECT ticker, (epoch_us(ts) // 60000000) * 60000000 AS minute_start, count(*) AS tick_count,
       sum(CAST(price AS DOUBLE)) AS price_sum, max(price) AS price_max, min(price) AS price_min
FROM ({DECODE_TICKS_SQL}) t GROUP BY ALL
"""


def _horizon_count_sql(size_minutes: int, slide_minutes: int) -> str:
    slide_us = slide_minutes * 60_000_000
    n = size_minutes // slide_minutes
    return f"""
SELECT ticker, (epoch_us(ts) // {slide_us} + k) * {slide_us} AS "timestamp", count(*) AS tick_count
FROM ({DECODE_TICKS_SQL}) t CROSS JOIN generate_series(1, {n}) AS g(k) GROUP BY ALL
"""


# All horizons with the number of ticks in each window.
HORIZON_ROLLUP_SQL = f"""
WITH a AS ({ALL_HORIZONS_SQL}),
c AS (
  SELECT 'eth_usd_price_5_min' AS fg_name, * FROM ({_horizon_count_sql(5, 1)})
  UNION ALL SELECT 'eth_usd_price_10_min', * FROM ({_horizon_count_sql(10, 5)})
  UNION ALL SELECT 'eth_usd_price_60_min', * FROM ({_horizon_count_sql(60, 10)})
)
SELECT a.*, c.tick_count FROM a JOIN c USING (fg_name, ticker, "timestamp")
"""

# Newest row per table and ticker of the three horizons.
LATEST_FEATURES_SQL = f"""
SELECT fg_name, 6 AS fg_version, ticker, "timestamp", price_avg, price_max, price_min
FROM ({ALL_HORIZONS_SQL}) a
QUALIFY row_number() OVER (PARTITION BY fg_name, ticker ORDER BY "timestamp" DESC) = 1
"""

# Ends of 5-minute windows missing between a ticker's first and last one.
MISSING_WINDOWS_SQL = f"""
WITH f AS ({PRICE_5_MIN_SQL}),
r AS (SELECT ticker, min("timestamp") AS lo, max("timestamp") AS hi FROM f GROUP BY ticker),
e AS (SELECT ticker, unnest(range(lo, hi + 60000000, 60000000)) AS "timestamp" FROM r)
SELECT ticker, "timestamp" FROM e ANTI JOIN f USING (ticker, "timestamp")
"""

# Windows present and missing per table, ticker and UTC day of the window end, and the share present.
WINDOW_COVERAGE_SQL = f"""
WITH f AS ({ALL_HORIZONS_SQL}),
s AS (SELECT * FROM (VALUES {", ".join(f"('{h.name}', {h.slide_us})" for h in LIVE_HORIZONS)}) v(fg_name, step)),
r AS (SELECT fg_name, ticker, step, min("timestamp") AS lo, max("timestamp") AS hi
      FROM f JOIN s USING (fg_name) GROUP BY ALL),
e AS (SELECT fg_name, ticker, unnest(range(lo, hi + step, step)) AS "timestamp" FROM r),
m AS (SELECT fg_name, ticker, "timestamp" FROM e ANTI JOIN f USING (fg_name, ticker, "timestamp")),
u AS (SELECT fg_name, ticker, "timestamp", true AS present FROM f
      UNION ALL SELECT fg_name, ticker, "timestamp", false FROM m),
c AS (SELECT fg_name, ticker, make_timestamp("timestamp" - "timestamp" % 86400000000) AS day_start,
             count(*) FILTER (WHERE present) AS windows, count(*) FILTER (WHERE NOT present) AS missing_windows
      FROM u GROUP BY ALL)
SELECT *, windows / (windows + missing_windows) AS coverage FROM c
"""

# Window features for every declared (name, version, size, slide).
SPEC_DRIVEN_WINDOWS_SQL = f"""
WITH t AS (SELECT ticker, epoch_us(ts) AS us, price FROM ({DECODE_TICKS_SQL}) x),
s AS (SELECT fg_name, fg_version, window_minutes * 60000000::BIGINT AS size_us,
             slide_minutes * 60000000::BIGINT AS slide_us
      FROM feature_specs),
a AS (
  SELECT s.fg_name, s.fg_version, t.ticker, t.price,
         unnest(range((t.us // s.slide_us + 1) * s.slide_us, t.us + s.size_us + 1, s.slide_us)) AS "timestamp"
  FROM t CROSS JOIN s
)
SELECT fg_name, fg_version, ticker, "timestamp", CAST(avg(price) AS FLOAT) AS price_avg,
       max(price) AS price_max, min(price) AS price_min
FROM a GROUP BY ALL
"""


# Mean price of every window between a ticker's first and last, each price weighted by the time it held.
TIME_WEIGHTED_PRICE_SQL = f"""
WITH t AS (
  SELECT ticker, price, epoch_us(ts) AS us, lead(epoch_us(ts)) OVER (PARTITION BY ticker ORDER BY ts, frame_id) AS until
  FROM ({DECODE_TICKS_SQL}) x
), h AS (
  SELECT fg_name, size_m * 60000000::BIGINT AS size, slide_m * 60000000::BIGINT AS slide
  FROM (VALUES ('eth_usd_price_5_min', 5, 1), ('eth_usd_price_10_min', 10, 5), ('eth_usd_price_60_min', 60, 10)) h(fg_name, size_m, slide_m)
), span AS (
  SELECT h.fg_name, h.size, h.slide, ticker, min(us) AS first_us, (min(us) // slide + 1) * slide AS low, (max(us) // slide) * slide + size AS high
  FROM t CROSS JOIN h GROUP BY h.fg_name, h.size, h.slide, ticker
), e AS (
  SELECT fg_name, ticker, size, first_us, g.e AS "timestamp" FROM span CROSS JOIN LATERAL generate_series(low, high, slide) AS g(e)
)
SELECT e.fg_name, e.ticker, e."timestamp",
       CAST(sum(CAST(price AS DOUBLE) * (least(coalesce(until, "timestamp"), "timestamp") - greatest(us, "timestamp" - size)))
            / any_value("timestamp" - greatest(first_us, "timestamp" - size)) AS FLOAT) AS price_twa,
       count(*) FILTER (WHERE us >= "timestamp" - size) AS ticks,
       any_value("timestamp" - greatest(first_us, "timestamp" - size)) AS covered_us
FROM e JOIN t ON t.ticker = e.ticker AND t.us < e."timestamp"
 AND (until IS NULL OR until > e."timestamp" - size OR us >= e."timestamp" - size)
GROUP BY e.fg_name, e.ticker, e."timestamp"
"""


@job
def feed_horizon(spark: SparkSession, base_dir: str, horizon: Horizon) -> DataFrame:
    """Features of one horizon over all decoded feed ticks."""
    ticks = feed_ticks(spark, base_dir)
    return windows.rollup_windows(windows.minute_partials(ticks), horizon)


@job
def price_5_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average, highest and lowest price per ticker, 5-minute windows every minute."""
    return feed_horizon(spark, base_dir, H5)


@job
def price_10_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average, highest and lowest price per ticker, 10-minute windows every 5 minutes."""
    return feed_horizon(spark, base_dir, H10)


@job
def price_60_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average, highest and lowest price per ticker, 60-minute windows every 10 minutes."""
    return feed_horizon(spark, base_dir, H60)


@job
def all_horizons(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three horizons in one result, tagged by feature table name."""
    return windows.horizon_features(feed_ticks(spark, base_dir))


@job
def minute_partials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker and minute: count, sum, maximum and minimum of prices."""
    return windows.minute_partials(feed_ticks(spark, base_dir))


@job
def horizon_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """All horizons merged from one-minute partials, with the tick count kept."""
    return windows.horizon_features(feed_ticks(spark, base_dir), with_count=True)


@job
def nested_events_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """5-minute features carrying the constant nested ``events`` list."""
    return windows.with_nested_events(price_5_min(spark, base_dir))


@job
def latest_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest feature row per table and ticker, as the online store serves it."""
    from tickfeatures.operators.store import latest_per_key

    partials = windows.minute_partials(feed_ticks(spark, base_dir))
    last = partials.groupBy("ticker").agg(F.max("minute_start").alias("last_minute"))
    # The newest window of a ticker holds its last minute, so no older partial than its size can count.
    longest = max(h.size_us for h in (H5, H10, H60))
    recent = partials.join(last, "ticker").where(F.col("minute_start") > F.col("last_minute") - longest).drop("last_minute")
    rows = windows.rollup_horizons(recent).withColumn("fg_version", F.lit(LIVE_VERSION))
    return latest_per_key(rows, ["fg_name", "ticker"]).select(
        "fg_name", "fg_version", "ticker", "timestamp", "price_avg", "price_max", "price_min"
    )


@job
def missing_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """5-minute window ends with no row between each ticker's first and last."""
    return windows.missing_windows(price_5_min(spark, base_dir), H5)


@job
def window_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per horizon, ticker and day: windows present, windows missing and the share present."""
    return windows.window_coverage(all_horizons(spark, base_dir))


@job
def spec_driven_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window features for every declared feature table version."""
    specs = read_table(spark, base_dir, "feature_specs")
    return windows.spec_windows(feed_ticks(spark, base_dir), specs)


@job
def time_weighted_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average price per ticker and window, each price weighted by how long it held; windows without ticks have a row too."""
    return prices.time_weighted_prices(feed_ticks(spark, base_dir))


@job
def price_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 5th and 95th percentile of price per ticker and window, from a kept table of sketches per minute."""
    sketches = kept_table(prices.minute_sketches(feed_ticks(spark, base_dir)), "price_percentiles", base_dir)
    return prices.price_percentiles(sketches)

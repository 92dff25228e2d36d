"""Uses of the live features: what readers of the online table were given, and forecasts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfeatures.config import LIVE_VERSION
from tickfeatures.functions.columns import normalise_ticker
from tickfeatures.operators import closing, forecast, store
from tickfeatures.plans import job
from tickfeatures.plans.feed import DECODE_TICKS_SQL, feed_ticks
from tickfeatures.plans.horizons import all_horizons
from tickfeatures.session import materialize
from tickfeatures.sources.tables import read_table

# Forecasts begin here; the model learns from what was known before.
FORECASTS_SINCE = datetime(2024, 3, 5, tzinfo=timezone.utc)

# Each lookup request with the newest window that the live stream had closed for its ticker by then.
ONLINE_LOOKUP_LATENCY_SQL = f"""
WITH t AS (
  SELECT x.ticker, x.price, epoch_us(x.ts) AS us, epoch_us(f.received_at) AS r
  FROM ({DECODE_TICKS_SQL}) x JOIN (SELECT DISTINCT frame_id, received_at FROM feed_frames) f USING (frame_id)
), h AS (
  SELECT * FROM (VALUES ('eth_usd_price_5_min', 5, 1), ('eth_usd_price_10_min', 10, 5),
                        ('eth_usd_price_60_min', 60, 10)) h(fg_name, size_m, slide_m)
), a AS (
  SELECT h.fg_name, t.ticker, t.price, t.r,
         (t.us // (h.slide_m * 60000000::BIGINT) + g.k) * (h.slide_m * 60000000::BIGINT) AS "timestamp"
  FROM t CROSS JOIN h CROSS JOIN LATERAL generate_series(1, h.size_m // h.slide_m) AS g(k)
), c AS (
  SELECT e."timestamp", min(t.r) AS closed
  FROM (SELECT DISTINCT "timestamp" FROM a) e JOIN t ON t.us - 30000000 >= e."timestamp" GROUP BY 1
), w AS (
  SELECT fg_name, ticker, "timestamp", c.closed, CAST(avg(price) AS FLOAT) AS price_avg,
         max(price) AS price_max, min(price) AS price_min
  FROM a JOIN c USING ("timestamp") WHERE a.r <= c.closed GROUP BY ALL
), q AS (
  SELECT request_id, lower(trim(ticker)) AS ticker, fg_name, fg_version, epoch_us(requested_at) AS asked FROM lookup_requests
)
SELECT q.request_id, q.ticker, q.fg_name, q.fg_version, w."timestamp" IS NOT NULL AS found, w."timestamp",
       w.price_avg, w.price_max, w.price_min, make_timestamptz(w.closed) AS closed_at, q.asked - w."timestamp" AS age_us
FROM q LEFT JOIN w ON q.fg_version = 6 AND w.fg_name = q.fg_name AND w.ticker = q.ticker AND w.closed <= q.asked
QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY w."timestamp" DESC NULLS LAST) = 1
"""


@job
def online_lookup_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the live online table answered to each read request, when that row was written, and its age in microseconds."""
    closed = closing.closed_windows(feed_ticks(spark, base_dir, extra=["received_at"])).withColumns({
        "fg_version": F.lit(LIVE_VERSION), "committed_at": F.col("closed_at"), "commit_id": F.lit(0).cast("long"),
    })
    requests = read_table(spark, base_dir, "lookup_requests").withColumn("ticker", normalise_ticker("ticker"))
    return store.as_of_lookup(requests, materialize(closed)).select(
        *store.ANSWER_COLUMNS, F.col("committed_at").alias("closed_at"),
        (F.unix_micros("requested_at") - F.col("timestamp")).alias("age_us"),
    )


@job
def price_forecast(spark: SparkSession, base_dir: str, since: datetime = FORECASTS_SINCE) -> DataFrame:
    """Forecast of each ticker's 5-minute average price five minutes ahead, beside the current and the later average."""
    return forecast.price_forecasts(all_horizons(spark, base_dir), int(since.timestamp()) * 1_000_000)

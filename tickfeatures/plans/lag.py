"""Arrival-lag reports over the feed, used to size the watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickfeatures.operators import lag
from tickfeatures.plans import job
from tickfeatures.plans.feed import DECODE_TICKS_SQL, feed_ticks

_TICKS_WITH_ARRIVAL_SQL = f"""
SELECT t.*, f.received_at FROM ({DECODE_TICKS_SQL}) t
JOIN (SELECT DISTINCT frame_id, received_at FROM feed_frames) f USING (frame_id)
"""

# Ticks, late ticks and greatest lag per ticker and event hour.
ARRIVAL_LAG_PROFILE_SQL = f"""
SELECT ticker, date_trunc('hour', ts) AS hour_start, count(*) AS ticks,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 30000000) AS late_ticks,
       max(epoch_us(received_at) - epoch_us(ts)) AS max_lag_us
FROM ({_TICKS_WITH_ARRIVAL_SQL}) x GROUP BY ALL
"""

# Ticks more than 30 s behind the greatest event time that arrived before them.
LATE_TICKS_SQL = f"""
WITH t AS (SELECT frame_id, ticker, ts, received_at, epoch_us(ts) AS ts_us, epoch_us(received_at) AS r_us
           FROM ({_TICKS_WITH_ARRIVAL_SQL}) x),
g AS (SELECT r_us, max(ts_us) AS g FROM t GROUP BY r_us),
m AS (SELECT r_us, max(g) OVER (ORDER BY r_us ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM g)
SELECT frame_id, ticker, ts, received_at, m - ts_us AS behind_us
FROM t JOIN m USING (r_us) WHERE ts_us < m - 30000000
"""

# Per ticker and event hour with late ticks: ticks, late ticks, their share, greatest distance behind.
LATE_TICK_ALERTS_SQL = f"""
WITH t AS (SELECT ticker, ts, epoch_us(ts) AS ts_us, epoch_us(received_at) AS r_us
           FROM ({_TICKS_WITH_ARRIVAL_SQL}) x),
g AS (SELECT r_us, max(ts_us) AS g FROM t GROUP BY r_us),
m AS (SELECT r_us, max(g) OVER (ORDER BY r_us ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM g),
h AS (SELECT ticker, date_trunc('hour', ts) AS hour_start, count(*) AS ticks,
             count(*) FILTER (WHERE m - ts_us > 30000000) AS late_ticks,
             max(m - ts_us) FILTER (WHERE m - ts_us > 30000000) AS max_behind_us
      FROM t JOIN m USING (r_us) GROUP BY ALL)
SELECT ticker, hour_start, ticks, late_ticks, late_ticks / ticks AS late_share, max_behind_us
FROM h WHERE late_ticks > 0
"""


@job
def ticks_with_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid feed ticks with the arrival time of their frame."""
    return feed_ticks(spark, base_dir, extra=["received_at"])


@job
def arrival_lag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker and event hour: ticks, ticks over 30 s late, greatest lag."""
    return lag.arrival_lag_profile(ticks_with_arrival(spark, base_dir))


@job
def approx_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile of arrival lag per ticker."""
    return lag.lag_quantiles(ticks_with_arrival(spark, base_dir))


@job
def late_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks a closed window would drop: over 30 s behind the event time seen."""
    return lag.late_ticks(ticks_with_arrival(spark, base_dir))


@job
def late_tick_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker and event hour, the ticks a 30 s watermark drops, for hours that have any."""
    return lag.late_tick_alerts(ticks_with_arrival(spark, base_dir))

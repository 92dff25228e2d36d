"""Window features over the shared ``events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickfeatures.config import LIVE_HORIZONS
from tickfeatures.operators import decode, windows
from tickfeatures.plans import job
from tickfeatures.plans.horizons import window_sql
from tickfeatures.sources.events import events_as_frames, events_as_ticks
from tickfeatures.sources.tables import read_table

H5, H10, H60 = LIVE_HORIZONS

# Events as ticks: event type as key, the UTC reading of ts, value as float.
EVENT_TICKS_SQL = """
SELECT event_type AS ticker, timezone('UTC', ts) AS ts, CAST(value AS FLOAT) AS price FROM events
WHERE event_type IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
"""

_USER_TICKS_SQL = """
SELECT user_id, timezone('UTC', ts) AS ts, CAST(value AS FLOAT) AS price FROM events
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
"""

# Window features of the event ticks per horizon.
EVENTS_PRICE_5_MIN_SQL = window_sql(EVENT_TICKS_SQL, 5, 1)
EVENTS_PRICE_10_MIN_SQL = window_sql(EVENT_TICKS_SQL, 10, 5)
EVENTS_PRICE_60_MIN_SQL = window_sql(EVENT_TICKS_SQL, 60, 10)

# 5-minute features keyed by user.
EVENTS_USER_PRICE_5_MIN_SQL = window_sql(_USER_TICKS_SQL, 5, 1, key="user_id")

# Events rendered as frames and decoded again.
EVENTS_FRAMES_ROUNDTRIP_SQL = """
SELECT DISTINCT ON (event_id) event_id AS frame_id, lower(trim(event_type)) AS ticker, timezone('UTC', ts) AS ts,
       CAST(value AS FLOAT) AS price
FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
ORDER BY event_id, ts, event_type, value
"""


@job
def events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shared events table."""
    return read_table(spark, base_dir, "events")


@job
def event_ticks(spark: SparkSession, base_dir: str, key: str = "event_type") -> DataFrame:
    """Events as ticks, keyed by event type or another column."""
    alias = "ticker" if key == "event_type" else key
    return events_as_ticks(events(spark, base_dir), key, alias)


@job
def events_price_5_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """5-minute features every minute on the event table, event type as key."""
    return windows.window_features(event_ticks(spark, base_dir), H5)


@job
def events_price_10_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """10-minute features every 5 minutes on the event table."""
    return windows.window_features(event_ticks(spark, base_dir), H10)


@job
def events_price_60_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """60-minute features every 10 minutes on the event table."""
    return windows.window_features(event_ticks(spark, base_dir), H60)


@job
def events_user_price_5_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """5-minute features every minute with one key per user."""
    return windows.window_features(event_ticks(spark, base_dir, "user_id"), H5, keys="user_id", many_keys=True)


@job
def events_frames_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events rendered as feed frames and decoded back to the same ticks."""
    return decode.decode_ticks(events_as_frames(events(spark, base_dir)))

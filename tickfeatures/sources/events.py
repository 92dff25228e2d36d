"""The shared ``events`` table seen as price ticks or as feed frames.

Each event is a tick: ``event_type`` (or another key column) is the series
key, ``ts`` - a wall-clock ``TIMESTAMP_NTZ`` - is read as UTC, and ``value``
rounded to float is the price.  Rows with a null key, time or value are
skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfeatures.functions.columns import utc_instant_from_local


def events_as_ticks(events: DataFrame, key: str = "event_type", key_alias: str = "ticker") -> DataFrame:
    """``key_alias, ts, price`` rows from ``events``."""
    return (
        events.where(F.col(key).isNotNull() & F.col("ts").isNotNull() & F.col("value").isNotNull())
        .select(
            F.col(key).alias(key_alias),
            utc_instant_from_local("ts").alias("ts"),
            F.col("value").cast("float").alias("price"),
        )
    )


def events_as_frames(events: DataFrame) -> DataFrame:
    """Render events as ticker feed frames: ``frame_id, value``.

    The frame carries ``type`` ticker, ``product_id`` (the event type), the
    UTC time as ``yyyy-MM-ddTHH:mm:ss.SSSSSSZ`` and the float price as text.
    ``event_id`` becomes the frame id; events sharing an id are rendered as
    one frame, the least by (ts, event_type, value).
    """
    valid = events.where(
        F.col("event_type").isNotNull() & F.col("ts").isNotNull() & F.col("value").isNotNull()
    )
    first = F.min(F.struct("ts", "event_type", "value")).alias("_e")
    rows = valid.groupBy("event_id").agg(first).select("event_id", "_e.*")
    frame = F.struct(
        F.lit("ticker").alias("type"),
        F.col("event_type").alias("product_id"),
        F.date_format(F.col("ts"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("time"),
        F.col("value").cast("float").cast("string").alias("price"),
    )
    return rows.select(F.col("event_id").alias("frame_id"), F.to_json(frame).alias("value"))

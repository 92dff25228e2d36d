"""Price-tick window features on Apache Spark.

The package turns landed exchange feed frames (JSON text) into typed price
ticks, aggregates them over sliding event-time windows per ticker, checks the
results against declared value ranges and maintains versioned feature tables
with a full history and an online (latest row per key) view.  Every transform
is a plain ``DataFrame -> DataFrame`` function, so the same code serves batch
backfills and Structured Streaming jobs.

Sub-packages:

* ``functions`` - column expressions (time and price parsing, epoch stamps).
* ``sources``   - readers that map raw tables to frames and ticks.
* ``operators`` - decoding, windowing, validation, store maintenance, lag.
* ``plans``     - end-to-end jobs over a folder of tables.
* ``streaming`` - the live Structured Streaming job and its helpers.
"""

from tickfeatures.config import (
    FEATURE_COLUMNS,
    LIVE_HORIZONS,
    Horizon,
    RangeCheck,
)

__all__ = ["FEATURE_COLUMNS", "LIVE_HORIZONS", "Horizon", "RangeCheck"]

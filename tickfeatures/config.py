"""Parameters shared by the jobs: horizons, watermark and range checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Sliding horizons of the live job: (feature table name, window minutes, slide minutes).
LIVE_HORIZON_SPECS = (
    ("eth_usd_price_5_min", 5, 1),
    ("eth_usd_price_10_min", 10, 5),
    ("eth_usd_price_60_min", 60, 10),
)

# Current feature table version written by the live job.
LIVE_VERSION = 6

# Event-time disorder tolerated before a window closes.
WATERMARK_DELAY = "30 seconds"
WATERMARK_DELAY_US = 30_000_000

# Product the live job subscribes to, and the constant key it stamps on ticks.
SUBSCRIBED_PRODUCT = "ETH-USD"
SUBSCRIBED_KEY = "eth-usd"

# The one range check declared on the current tables: price_avg in [-1, 0].
LIVE_CHECK_COLUMN = "price_avg"
LIVE_CHECK_MIN = -1.0
LIVE_CHECK_MAX = 0.0

# Constant nested list carried by the output record: one (sku, timestamp) pair.
NESTED_EVENT_SKU = "sku-1"
NESTED_EVENT_TIMESTAMP = 123

MINUTE_US = 60_000_000


@dataclass(frozen=True)
class Horizon:
    """A sliding event-time window: size and slide in whole minutes."""

    name: str
    window_minutes: int
    slide_minutes: int
    version: int = LIVE_VERSION

    def __post_init__(self) -> None:
        if self.window_minutes <= 0 or self.slide_minutes <= 0:
            raise ValueError(f"{self.name}: window and slide must be positive")
        if self.slide_minutes > self.window_minutes:
            raise ValueError(f"{self.name}: slide larger than the window")

    @property
    def size_us(self) -> int:
        return self.window_minutes * MINUTE_US

    @property
    def slide_us(self) -> int:
        return self.slide_minutes * MINUTE_US

    @property
    def size(self) -> str:
        return f"{self.window_minutes} minutes"

    @property
    def slide(self) -> str:
        return f"{self.slide_minutes} minutes"


LIVE_HORIZONS = tuple(Horizon(n, w, s) for n, w, s in LIVE_HORIZON_SPECS)


@dataclass(frozen=True)
class RangeCheck:
    """Inclusive bounds on one column; a ``None`` bound is open."""

    column: str | None
    min_value: float | None
    max_value: float | None


LIVE_CHECK = RangeCheck(LIVE_CHECK_COLUMN, LIVE_CHECK_MIN, LIVE_CHECK_MAX)

# Columns of a feature table, in order.
FEATURE_COLUMNS = ("ticker", "timestamp", "price_avg", "price_max", "price_min")

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("price_avg", T.FloatType()),
        T.StructField("price_max", T.FloatType()),
        T.StructField("price_min", T.FloatType()),
    ]
)

TICK_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.FloatType()),
    ]
)

# Reasons a frame is set aside, in the order the checks apply.
REJECT_REASONS = ("malformed_json", "missing_type", "bad_time", "bad_price", "missing_product")

"""Column expressions used by the jobs; all are built-in Spark functions."""

from tickfeatures.functions.columns import (
    epoch_micros,
    event_day,
    event_time_from_text,
    finite_price_from_text,
    minute_start_micros,
    nested_events,
    normalise_ticker,
    utc_instant_from_local,
    window_end_micros,
)

__all__ = [
    "epoch_micros",
    "event_day",
    "event_time_from_text",
    "finite_price_from_text",
    "minute_start_micros",
    "nested_events",
    "normalise_ticker",
    "utc_instant_from_local",
    "window_end_micros",
]

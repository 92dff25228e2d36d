"""Scalar column expressions.

Everything here is a composition of built-in ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickfeatures.config import MINUTE_US, NESTED_EVENT_SKU, NESTED_EVENT_TIMESTAMP

# Shape of an event time on the feed: date, 'T', time of day, optional fraction, 'Z'.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z\z"

# Shape of a finite decimal price, as JSON text or a rendered JSON number.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time_from_text(text: str | Column) -> Column:
    """Parse an ISO-8601 UTC instant such as ``2024-03-04T00:00:00.255896Z``.

    Returns null unless the text has exactly the feed's shape; a bare date or a
    missing ``Z`` is refused even though a plain cast would take it.  Digits
    past microseconds are cut, not rounded.
    """
    t = _col(text)
    cut = F.regexp_replace(t, r"(\.\d{6})\d+Z$", "$1Z")
    return F.when(t.rlike(EVENT_TIME_PATTERN), cut.try_cast("timestamp"))


def finite_price_from_text(text: str | Column) -> Column:
    """Parse a decimal price to a 32-bit float; null for NaN, infinity or text.

    The decimal is rounded once, straight to float.
    """
    t = _col(text)
    value = t.try_cast("float")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(t.rlike(DECIMAL_PATTERN) & finite, value)


def normalise_ticker(text: str | Column) -> Column:
    """Series key of a product id: surrounding blanks removed, lower case."""
    return F.lower(F.trim(_col(text)))


def epoch_micros(ts: str | Column) -> Column:
    """A ``TIMESTAMP`` as microseconds since the epoch."""
    return F.unix_micros(_col(ts))


def utc_instant_from_local(ts_ntz: str | Column) -> Column:
    """Read a ``TIMESTAMP_NTZ`` wall-clock value as a UTC instant.

    Independent of ``spark.sql.session.timeZone``: the fields are reassembled
    in UTC instead of going through the session zone.
    """
    c = _col(ts_ntz)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.date_part(F.lit("SECOND"), c), F.lit("UTC"),
    )


def minute_start_micros(ts: str | Column) -> Column:
    """Start of the UTC minute holding ``ts``, in epoch microseconds."""
    us = epoch_micros(ts)
    return us - F.pmod(us, F.lit(MINUTE_US))


def window_end_micros(window: str | Column) -> Column:
    """Exclusive end of a ``window`` struct in epoch microseconds."""
    return F.unix_micros(_col(window).getField("end"))


def nested_events() -> Column:
    """The constant one-element ``events`` list of the output record."""
    return F.array(
        F.struct(
            F.lit(NESTED_EVENT_SKU).alias("sku"),
            F.lit(NESTED_EVENT_TIMESTAMP).cast("long").alias("timestamp"),
        )
    )


def event_day(us: str | Column) -> Column:
    """Date of an instant in epoch microseconds, in the session's zone."""
    return F.to_date(F.timestamp_micros(_col(us)))

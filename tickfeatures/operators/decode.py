"""Decoding of landed feed frames into typed ticks and rejects.

A frame is one JSON text.  Each frame gets exactly one outcome:

* ``tick``   - a ticker message with a valid time, price and product;
* ``skip``   - a null value, or a JSON object of another message type;
* ``reject`` - anything else, with the first failed check as its reason, in
  the order ``malformed_json``, ``missing_type``, ``bad_time``, ``bad_price``,
  ``missing_product``.

The whole text must be exactly one JSON object.  Spark's JSON reader stops
after the first value and ignores what follows, so the text is parsed as the
single element of a JSON array: trailing text, a second value, blank input or
a bare ``null`` then fail or give the wrong element count.  ``type`` is read
as a ``VARIANT`` so that a number or object in that field is not mistaken for
text.  Only the four fields the jobs use are materialised; other keys are
skipped by the parser.

Rows sharing a ``frame_id`` are copies of one message and decode identically,
so duplicates are removed after decoding, on the narrow decoded rows rather
than the raw text.  The JSON text is parsed once per row (see :func:`once`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfeatures.functions.columns import (
    event_time_from_text,
    finite_price_from_text,
    normalise_ticker,
)

FRAME_FIELDS = T.StructType(
    [
        T.StructField("type", T.VariantType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("_end", T.BooleanType()),
    ]
)

# Strict JSON: no single quotes, no bare NaN or Infinity.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

TICK_COLUMNS = ("frame_id", "ticker", "ts", "price")


def parse_frame(value: str | Column) -> Column:
    """The frame text as the first of two elements of a JSON array, the second being an end mark.

    Text that closes the array itself, or that holds more than one value,
    leaves the mark elsewhere than in second place.
    """
    v = F.col(value) if isinstance(value, str) else value
    marked = F.concat(F.lit("["), v, F.lit(',{"_end":true}]'))
    return F.from_json(marked, T.ArrayType(FRAME_FIELDS), JSON_OPTIONS)


def message_type(fields: Column) -> Column:
    """The ``type`` field when it is JSON text, else null."""
    t = fields.getField("type")
    return F.when(F.schema_of_variant(t) == "STRING", F.variant_get(t, "$", "string"))


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, each evaluated exactly once per row.

    The expressions are produced by a generator, which the optimizer does not
    inline into later filters and projections; a costly parse referenced by
    several derived columns is therefore not repeated for each of them.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def classify_frames(frames: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoding outcome to every frame row.

    Adds ``msg_type`` (lower case), ``outcome`` (tick, skip or reject),
    ``reason`` (rejects only), ``is_object`` and the tick fields ``ticker``,
    ``ts`` and ``price`` (ticks only).  All other input columns are kept.
    """
    a = F.col("_a")
    parsed = once(frames, _a=parse_frame(value_col))
    f = F.when((F.size(a) == 2) & F.get(a, 1).getField("_end"), F.get(a, 0))
    fields = once(
        parsed,
        _object=f.isNotNull(),
        _type=message_type(f),
        _ts=event_time_from_text(f.getField("time")),
        _price=finite_price_from_text(f.getField("price")),
        _product=f.getField("product_id"),
    )
    v = F.col(value_col)
    obj, mtype = F.col("_object"), F.lower("_type")
    reason = (
        F.when(v.isNull(), F.lit(None))
        .when(~obj, F.lit("malformed_json"))
        .when(mtype.isNull(), F.lit("missing_type"))
        .when(mtype != "ticker", F.lit(None))
        .when(F.col("_ts").isNull(), F.lit("bad_time"))
        .when(F.col("_price").isNull(), F.lit("bad_price"))
        .when(F.col("_product").isNull(), F.lit("missing_product"))
    )
    is_tick = v.isNotNull() & obj & (mtype == "ticker")
    out = fields.withColumn("reason", reason.cast("string")).withColumn(
        "outcome", F.when(F.col("reason").isNotNull(), "reject").when(is_tick, "tick").otherwise("skip")
    )
    tick = F.col("outcome") == "tick"
    return out.select(
        *frames.columns,
        mtype.alias("msg_type"),
        "reason",
        "outcome",
        F.when(tick, normalise_ticker("_product")).alias("ticker"),
        F.when(tick, F.col("_ts")).alias("ts"),
        F.when(tick, F.col("_price")).alias("price"),
        obj.alias("is_object"),
    )


def decode_ticks(frames: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Valid ticks, one row per ``frame_id``: ``frame_id, ticker, ts, price``.

    ``extra`` names further frame columns to carry (e.g. ``received_at``).
    Rows sharing a ``frame_id`` are copies of one message, so they decode to
    equal rows and a plain ``distinct`` - a hash aggregation on the narrow
    decoded columns, partially applied before the shuffle - removes them.
    """
    cols = list(TICK_COLUMNS) + list(extra)
    return (
        classify_frames(frames.select("frame_id", "value", *extra))
        .where(F.col("outcome") == "tick")
        .select(*cols)
        .distinct()
    )


def rejected_frames(frames: DataFrame) -> DataFrame:
    """Frames that cannot become ticks: ``frame_id, reason, value`` (raw text)."""
    return (
        classify_frames(frames.select("frame_id", "value"))
        .where(F.col("outcome") == "reject")
        .select("frame_id", "reason", "value")
        .distinct()
    )


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Rejected frames per reason: ``reason, frames``.

    Expects one row per frame, as :func:`rejected_frames` returns.
    """
    return rejects.groupBy("reason").agg(F.count("*").alias("frames"))


def message_type_counts(frames: DataFrame) -> DataFrame:
    """Distinct frames per lower-cased message type, over JSON objects only.

    ``msg_type`` is null for a missing or non-text type.
    """
    c = classify_frames(frames.select("frame_id", "value")).where("is_object")
    return (
        c.select("frame_id", "msg_type")
        .distinct()
        .groupBy("msg_type")
        .agg(F.count("*").alias("frames"))
    )


def redelivered_frames(frames: DataFrame) -> DataFrame:
    """Frame ids landed more than once: ``frame_id, copies``."""
    return (
        frames.groupBy("frame_id")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


def select_products(ticks: DataFrame, products: Iterable[str]) -> DataFrame:
    """Ticks of the listed products; case and surrounding blanks do not matter."""
    keys = sorted({p.strip().lower() for p in products if p is not None})
    if not keys:
        return ticks.where(F.lit(False))
    return ticks.where(F.col("ticker").isin(keys))

"""Sliding event-time window features.

A horizon is a window size and a slide, both whole minutes.  A tick at time
``t`` belongs to every window ``[end - size, end)`` whose ``end`` is a
multiple of the slide since the epoch, so a tick lying exactly on ``end``
counts in the later windows.  Each window holding at least one tick gives one
row: ``timestamp`` (the window end in epoch microseconds), ``price_avg`` (the
mean computed in double and rounded once to float), ``price_max`` and
``price_min``.

Two equivalent plans are offered:

* :func:`window_features` groups ticks by ``F.window`` directly.  It works on
  batch and streaming input and is what the live job uses.
* :func:`rollup_windows` first reduces ticks to one-minute partial aggregates
  (:func:`minute_partials`) and then merges the partials of each window.  In
  batch this shares one reduction between all horizons and expands far fewer
  rows; on a stream it would lose late ticks once their minute closed, so it
  is batch only.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfeatures.config import MINUTE_US, LIVE_HORIZONS, Horizon
from tickfeatures.functions.columns import minute_start_micros, nested_events, window_end_micros

VALUE_COLUMNS = ("price_avg", "price_max", "price_min")
DAY_US = 1440 * MINUTE_US

# Length of a block of time in window sizes: a twelfth of the rows is in two blocks.
SIZES_PER_BLOCK = 12


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def window_features(
    ticks: DataFrame,
    horizon: Horizon,
    keys: str | Sequence[str] = "ticker",
    ts: str = "ts",
    price: str = "price",
    many_keys: bool = False,
) -> DataFrame:
    """Average, maximum and minimum price per key and sliding window.

    Returns ``*keys, timestamp, price_avg, price_max, price_min``.  Rows with a
    null time or price are ignored.  ``many_keys`` is for batches in which most
    keys have few ticks a window, so that grouping them before they are
    shuffled would leave more rows than there are ticks.
    """
    k = _keys(keys)
    if many_keys:
        return _sparse_features(ticks.where(F.col(ts).isNotNull() & F.col(price).isNotNull()), horizon, k, ts, price)
    return (
        ticks.where(F.col(ts).isNotNull() & F.col(price).isNotNull())
        .groupBy(*k, F.window(ts, horizon.size, horizon.slide).alias("window"))
        .agg(
            F.avg(price).cast("float").alias("price_avg"),
            F.max(price).alias("price_max"),
            F.min(price).alias("price_min"),
        )
        .select(*k, window_end_micros("window").alias("timestamp"), *VALUE_COLUMNS)
    )


def _sparse_features(ticks: DataFrame, horizon: Horizon, keys: list[str], ts: str, price: str) -> DataFrame:
    """:func:`window_features` from ticks in order of time: each is shuffled once, not once per window.

    The last tick before a window ends gives the window's row, from the ticks in the window up to then.
    """
    step = gcd(horizon.size_us, horizon.slide_us)
    us = F.unix_micros(ts)
    series = Window.partitionBy(*keys, "_block").orderBy("_start")

    def window_ending(after: int) -> Column:
        inside = series.rangeBetween(after - horizon.size_us, 0)
        return F.struct(
            (F.col("_start") + after).alias("timestamp"),
            F.avg(price).over(inside).cast("float").alias("price_avg"),
            F.max(price).over(inside).alias("price_max"),
            F.min(price).over(inside).alias("price_min"),
        )

    ends = [window_ending(after) for after in range(step, horizon.size_us + 1, step)]
    return (
        _by_block(ticks.select(*keys, (us - F.pmod(us, F.lit(step))).alias("_start"), price), keys, "_start", horizon.size_us)
        .select(*keys, "_block", F.lead("_start").over(series).alias("_next"), F.array(*ends).alias("_windows"))
        .select(*keys, "_block", "_next", F.inline("_windows"))
        .where(_in_block(horizon.size_us) & (F.pmod(F.col("timestamp") - horizon.size_us, F.lit(horizon.slide_us)) == 0))
        .where(F.col("_next").isNull() | (F.col("timestamp") <= F.col("_next")))
        .select(*keys, "timestamp", *VALUE_COLUMNS)
    )


def minute_partials(
    ticks: DataFrame,
    keys: str | Sequence[str] = "ticker",
    ts: str = "ts",
    price: str = "price",
) -> DataFrame:
    """Mergeable one-minute partial aggregates per key.

    Returns ``*keys, minute_start, tick_count, price_sum, price_max,
    price_min``; ``price_sum`` adds the float prices in double.
    """
    k = _keys(keys)
    return (
        ticks.where(F.col(ts).isNotNull() & F.col(price).isNotNull())
        .groupBy(*k, minute_start_micros(ts).alias("minute_start"))
        .agg(
            F.count("*").alias("tick_count"),
            F.sum(F.col(price).cast("double")).alias("price_sum"),
            F.max(price).alias("price_max"),
            F.min(price).alias("price_min"),
        )
    )


def window_ends(start_us: Column, span_us: int, horizon: Horizon) -> Column:
    """Ends of every window of ``horizon`` that contains ``[start, start + span)``.

    Both ``start`` and ``span`` must be whole minutes.  The ends are the
    multiples of the slide in ``(start + span - 1 minute, start + size]``.
    """
    slide = F.lit(horizon.slide_us)
    lo = start_us + F.lit(span_us - MINUTE_US)
    first = lo - F.pmod(lo, slide) + slide
    hi = start_us + F.lit(horizon.size_us)
    last = hi - F.pmod(hi, slide)
    return F.sequence(first, last, slide)


def _by_block(rows: DataFrame, keys: list[str], start: str, size_us: int) -> DataFrame:
    """``rows`` shuffled by key and ``_block`` of time, so that windows of up to ``size_us`` can be built where the rows are.

    A row comes once for every block in which a window that holds it ends: once, or twice near the end of a block.
    """
    first, last = F.col(start) + MINUTE_US, F.col(start) + size_us
    blocks = F.sequence(_block_start(first, size_us), _block_start(last, size_us), F.lit(SIZES_PER_BLOCK * size_us))
    return rows.withColumn("_block", F.explode(blocks)).repartition(*keys, "_block")


def _block_start(us: Column, size_us: int) -> Column:
    return us - F.pmod(us, F.lit(SIZES_PER_BLOCK * size_us))


def _in_block(size_us: int) -> Column:
    return _block_start(F.col("timestamp"), size_us) == F.col("_block")


def rollup_windows(
    partials: DataFrame,
    horizon: Horizon,
    keys: str | Sequence[str] = "ticker",
    with_count: bool = False,
) -> DataFrame:
    """Merge one-minute partials into the windows of ``horizon``.

    Counts and sums add up, the larger maximum and the smaller minimum win.
    Gives the same rows as :func:`window_features` on the underlying ticks.
    """
    k = _keys(keys)
    merged = (
        partials.select(
            *k,
            F.explode(window_ends(F.col("minute_start"), MINUTE_US, horizon)).alias("timestamp"),
            "tick_count", "price_sum", "price_max", "price_min",
        )
        .groupBy(*k, "timestamp")
        .agg(
            F.sum("tick_count").alias("tick_count"),
            F.sum("price_sum").alias("price_sum"),
            F.max("price_max").alias("price_max"),
            F.min("price_min").alias("price_min"),
        )
    )
    cols = [*k, "timestamp", (F.col("price_sum") / F.col("tick_count")).cast("float").alias("price_avg"),
            "price_max", "price_min"]
    if with_count:
        cols.append("tick_count")
    return merged.select(*cols)


def tagged_window_ends(start_us: Column, span_us: int, horizons: Iterable[Horizon]) -> Column:
    """``(fg_name, timestamp, first)`` structs: the windows of every horizon containing a span.

    ``first`` marks the earliest window end of each horizon.
    """

    def tag(name: str):
        return lambda end, i: F.struct(
            F.lit(name).alias("fg_name"), end.alias("timestamp"), (i == 0).alias("first")
        )

    return F.concat(*[F.transform(window_ends(start_us, span_us, h), tag(h.name)) for h in horizons])


def horizon_features(
    ticks: DataFrame,
    horizons: Iterable[Horizon] = LIVE_HORIZONS,
    keys: str | Sequence[str] = "ticker",
    with_count: bool = False,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """All horizons of ``ticks`` in one result: :func:`rollup_horizons` of their one-minute partials."""
    return rollup_horizons(minute_partials(ticks, keys), horizons, keys, with_count, counts)


def rollup_horizons(
    partials: DataFrame,
    horizons: Iterable[Horizon] = LIVE_HORIZONS,
    keys: str | Sequence[str] = "ticker",
    with_count: bool = False,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """All horizons in one result, tagged with their feature table name.

    The ticks have been reduced to one-minute partials once; each partial is
    expanded into its windows of every horizon at once and merged by a single
    aggregation keyed by table, key and window end.  Returns ``fg_name,
    *keys, timestamp, price_avg, price_max, price_min`` (plus ``tick_count``
    when asked).  ``counts`` adds columns that count the ticks whose
    ``minute_start`` meets a condition.
    """
    k = _keys(keys)
    cols = ["fg_name", *k, "timestamp", (F.col("price_sum") / F.col("tick_count")).cast("float").alias("price_avg"),
            "price_max", "price_min"]
    if with_count:
        cols.append("tick_count")
    return horizon_totals(partials, horizons, k, counts).select(*cols, *(counts or {}))


def horizon_totals(
    partials: DataFrame,
    horizons: Iterable[Horizon] = LIVE_HORIZONS,
    keys: str | Sequence[str] = "ticker",
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """The merged partials behind :func:`rollup_horizons`: ``fg_name, *keys, timestamp, tick_count, price_sum, price_max, price_min``.

    Partials are shuffled before they are expanded into windows: a minute is in up to 13 windows of the live horizons.
    """
    k = _keys(keys)
    hs = list(horizons)
    longest = max(h.size_us for h in hs)
    return (
        _by_block(partials, k, "minute_start", longest)
        .select(
            *k, "_block", F.inline(tagged_window_ends(F.col("minute_start"), MINUTE_US, hs)),
            "minute_start", "tick_count", "price_sum", "price_max", "price_min",
        )
        .where(_in_block(longest))
        .groupBy("fg_name", *k, "_block", "timestamp")
        .agg(
            F.sum("tick_count").alias("tick_count"),
            F.sum("price_sum").alias("price_sum"),
            F.max("price_max").alias("price_max"),
            F.min("price_min").alias("price_min"),
            *[F.sum(F.when(c, F.col("tick_count")).otherwise(0)).alias(name) for name, c in (counts or {}).items()],
        )
        .drop("_block")
    )


def with_nested_events(features: DataFrame) -> DataFrame:
    """Add the constant ``events`` list column of the output record."""
    return features.withColumn("events", nested_events())


def _gap_pairs(
    features: DataFrame, keys: list[str], step: Column, bucket_us: int
) -> tuple[DataFrame, DataFrame]:
    """Every feature row, and each pair of consecutive rows of a key further apart than ``step``.

    Rows are ordered within ``(key, bucket)`` only, so a key holding most of
    the rows is spread over one task per bucket; the last row of each bucket
    is then paired with the first row of the key's next bucket, an ordering
    over one row per bucket.  Both results read the same shuffle of
    ``features``, which is computed once.  Returns ``(rows, gaps)``: ``rows``
    has ``*keys, timestamp``; ``gaps`` has ``*keys, _step, timestamp, _next``.
    """
    bucket = Window.partitionBy(*keys, "_b")
    inner = (
        features.select(*keys, "timestamp", step.alias("_step"))
        .withColumn("_b", F.col("timestamp") - F.pmod("timestamp", F.lit(bucket_us)))
        .withColumns({"_next": F.lead("timestamp").over(bucket.orderBy("timestamp")), "_first": F.min("timestamp").over(bucket)})
    )
    across = inner.where(F.col("_next").isNull()).select(
        *keys, "_step", "timestamp", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_b")).alias("_next")
    )
    gaps = (
        inner.select(*keys, "_step", "timestamp", "_next")
        .unionByName(across)
        .where(F.col("_next") - F.col("timestamp") > F.col("_step"))
    )
    return inner.select(*keys, "timestamp"), gaps


def missing_windows(
    features: DataFrame,
    horizon: Horizon,
    keys: str | Sequence[str] = "ticker",
    bucket_us: int = DAY_US,
) -> DataFrame:
    """Window ends absent between each key's first and last feature row.

    Looks at consecutive rows of a key and emits the ends inside each gap, so
    the work is proportional to the rows and the gaps, never to a full
    calendar of every key.  Rows are ordered within ``(key, day)`` and then
    across one row per day, so no key gathers in one task.
    """
    k = _keys(keys)
    _, gaps = _gap_pairs(features, k, F.lit(horizon.slide_us), bucket_us)
    days = _days_of_gaps(gaps, k).withColumn("_i", F.explode(F.sequence("_first", "_last")))
    return days.select(*k, (F.col("timestamp") + F.col("_i") * F.col("_step")).alias("timestamp"))


def _day_start(us: Column) -> Column:
    return us - F.pmod(us, F.lit(DAY_US))


def _days_of_gaps(gaps: DataFrame, keys: list[str]) -> DataFrame:
    """One row per gap and UTC day in which a window end is missing.

    A gap from ``timestamp`` to ``_next`` misses the ends ``timestamp + i *
    _step`` strictly between them; ``_first`` and ``_last`` are the least and
    the greatest ``i`` whose end falls in the day, so a gap of any length is
    handled day by day.
    """
    lo, hi = F.col("timestamp") + F.col("_step"), F.col("_next") - F.col("_step")
    g = gaps.select(*keys, "timestamp", "_step", lo.alias("_lo"), hi.alias("_hi")).withColumn(
        "_day", F.explode(F.sequence(_day_start(F.col("_lo")), _day_start(F.col("_hi")), F.lit(DAY_US)))
    )
    last = F.expr(f"(least(_hi, _day + {DAY_US - 1}) - timestamp) div _step")
    first = F.expr("(greatest(_lo, _day) - timestamp + _step - 1) div _step")
    return g.select(*keys, "timestamp", "_step", "_day", first.alias("_first"), last.alias("_last")).where("_last >= _first")


def window_coverage(
    features: DataFrame,
    horizons: Iterable[Horizon] = LIVE_HORIZONS,
    keys: str | Sequence[str] = "ticker",
    bucket_us: int = DAY_US,
) -> DataFrame:
    """Per feature table, key and UTC day: windows present, windows missing and the share present.

    ``features`` has ``fg_name, *keys, timestamp`` for the tables named by
    ``horizons`` (each gap is measured in its table's slide).  A window is
    missing when it lies between the key's first and last row and has no
    row; it counts in the day of its end.  Missing windows are counted per
    day, never listed, so a long outage costs one row per day.  Returns
    ``fg_name, *keys, day_start, windows, missing_windows, coverage``.
    """
    k = ["fg_name", *_keys(keys)]
    slides = F.create_map(*[F.lit(x) for h in horizons for x in (h.name, h.slide_us)])
    rows, gaps = _gap_pairs(features, k, slides[F.col("fg_name")], bucket_us)
    present = rows.select(*k, _day_start(F.col("timestamp")).alias("_day"), F.lit(1).alias("_present"),
                          F.lit(0).cast("long").alias("_missing"))
    missing = _days_of_gaps(gaps, k).select(*k, "_day", F.lit(0).alias("_present"), F.expr("_last - _first + 1").alias("_missing"))
    return (
        present.unionByName(missing)
        .groupBy(*k, F.timestamp_micros("_day").alias("day_start"))
        .agg(F.sum("_present").cast("long").alias("windows"), F.sum("_missing").alias("missing_windows"))
        .withColumn("coverage", F.col("windows") / (F.col("windows") + F.col("missing_windows")))
    )


def spec_windows(ticks: DataFrame, specs: DataFrame, keys: str | Sequence[str] = "ticker") -> DataFrame:
    """Window features for every declared ``(fg_name, fg_version)`` from its own size and slide.

    Windows are computed once per distinct (size, slide) - in one expansion
    of shared one-minute partials and one aggregation - and then fanned out
    to every declaration of that shape with an equi-join, so equal shapes
    cost nothing extra and still give separate rows.
    """
    from tickfeatures.operators.joins import small_side

    k = _keys(keys)
    shapes = specs.select("window_minutes", "slide_minutes").distinct().toLocalIterator()
    hs = [Horizon(f"{w}/{sl}", w, sl) for w, sl in sorted((r["window_minutes"], r["slide_minutes"]) for r in shapes)]
    decl = specs.select("fg_name", "fg_version", F.format_string("%d/%d", "window_minutes", "slide_minutes").alias("_shape"))
    out = ["fg_name", "fg_version", *k, "timestamp", *VALUE_COLUMNS]
    if not hs:
        return decl.select(*out[:2], *[F.lit(None).alias(c) for c in out[2:]]).where(F.lit(False))
    rows = horizon_features(ticks, hs, k).withColumnRenamed("fg_name", "_shape")
    return rows.join(small_side(decl), "_shape").select(*out)

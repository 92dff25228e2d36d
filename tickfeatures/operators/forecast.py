"""Forecasts of a ticker's next average price from its window features.

The model is linear: it adds up how far recent averages and extremes lie from
the current average, each times a weight that is the same for all tickers.
Everything is relative to the current price, so cheap and dear tickers teach
the model alike.  Spark sums the products of the inputs over the training rows,
which leaves a small system of equations to solve.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfeatures.config import LIVE_HORIZONS, MINUTE_US, Horizon
from tickfeatures.session import materialize

EARLIER = 6  # how many earlier rows of a ticker are read
LARGEST_MOVE = 0.05  # log ratio beyond which a difference counts as a stray price
PRIOR_ROWS = 200  # weight of the assumption that the price stays, in training rows


def model_inputs(features: DataFrame, horizons: tuple[Horizon, ...] = LIVE_HORIZONS) -> DataFrame:
    """``ticker, timestamp, naive, actual`` and the inputs ``x``, a row for each of the first horizon's windows.

    ``features`` has the rows of all horizons.  ``naive`` is the window's average and ``actual`` that of the next window
    without common ticks, null if there is none.  Inputs come from windows that end at or before ``timestamp``.
    """
    first, *others = horizons
    by_time = Window.partitionBy("ticker").orderBy("timestamp")
    so_far = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def newest(h: Horizon, value: str) -> Column:
        return F.last(F.when(F.col("fg_name") == h.name, F.col(value)), ignorenulls=True).over(so_far)

    longest = max(horizons, key=lambda h: h.window_minutes)
    levels = {f"avg_{h.window_minutes}": newest(h, "price_avg") for h in others}
    levels |= {f"{v}_far": newest(longest, f"price_{v}") for v in ("max", "min")}
    rows = features.withColumns(levels).where(F.col("fg_name") == first.name)
    before = {f"before_{k}": F.lag("price_avg", k).over(by_time) for k in range(1, EARLIER + 1)}
    minutes = (F.col("timestamp") - F.lag("timestamp").over(by_time)) / MINUTE_US
    following = by_time.rangeBetween(first.size_us, first.size_us)
    rows = rows.withColumns(before | {"minutes": minutes, "actual": F.max("price_avg").over(following)})

    def against_now(price: str) -> Column:
        return F.coalesce(_log_ratio(F.col(price), F.col("price_avg")), F.lit(0.0))

    slope = against_now("before_1") / F.coalesce("minutes", F.lit(1.0))
    x = F.array(*[against_now(c) for c in ("price_max", "price_min", *levels, *before)], slope)
    return rows.select("ticker", "timestamp", F.col("price_avg").alias("naive"), "actual", x.alias("x"))


def _log_ratio(price: Column, to: Column) -> Column:
    """Log of ``price / to``, at most :data:`LARGEST_MOVE` either way; null unless both are positive."""
    return F.when((price > 0) & (to > 0), _bounded(F.log(price.cast("double") / to)))


def _bounded(move: Column) -> Column:
    return F.greatest(F.least(move, F.lit(LARGEST_MOVE)), F.lit(-LARGEST_MOVE))


def fit(rows: DataFrame, inputs: int) -> list[float]:
    """Weights of the ``inputs`` entries of ``x``, from rows with ``naive`` and ``actual``; zeros if there are none."""
    y = _log_ratio(F.col("actual"), F.col("naive"))
    x = [F.get("x", F.lit(k)) for k in range(inputs)]
    pairs = [(i, j) for i in range(inputs) for j in range(i, inputs)]
    sums = rows.where(y.isNotNull()).agg(
        F.count("*"), *[F.sum(x[k] * y) for k in range(inputs)], *[F.sum(x[i] * x[j]) for i, j in pairs]
    ).first()
    if not sums[0]:
        return [0.0] * inputs
    products = np.zeros((inputs, inputs))
    for (i, j), value in zip(pairs, sums[1 + inputs :]):
        products[i, j] = products[j, i] = value
    prior = PRIOR_ROWS / sums[0] * np.diag(products.diagonal()) + 1e-12 * np.eye(inputs)
    return np.linalg.solve(products + prior, np.array(sums[1 : 1 + inputs], float)).tolist()


def price_forecasts(features: DataFrame, since_us: int, horizons: tuple[Horizon, ...] = LIVE_HORIZONS) -> DataFrame:
    """``ticker, timestamp, naive, forecast, actual`` for every window of the first horizon from ``since_us`` on.

    The model learns from windows whose next one had ended by ``since_us``.  A price that is not positive is its own
    forecast.
    """
    rows = materialize(model_inputs(features, horizons))
    inputs = len(horizons) - 1 + 2 + 2 + EARLIER + 1
    weights = fit(rows.where(F.col("timestamp") + horizons[0].size_us <= since_us), inputs)
    move = _bounded(reduce(add, [F.get("x", F.lit(k)) * w for k, w in enumerate(weights)]))
    naive = F.col("naive").cast("double")
    return rows.where(F.col("timestamp") >= since_us).select(
        "ticker", "timestamp", "naive", F.when(naive > 0, naive * F.exp(move)).otherwise(naive).alias("forecast"), "actual"
    )

"""Studies of the archive: drift of the live features, co-movement of tickers and a trading rule on past prices.

Each reduces ticks to at most one row per ticker and some minutes before it puts a ticker's rows in order, so the rows of
one ticker that meet in a task grow with time, not with the number of ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfeatures.config import MINUTE_US, Horizon
from tickfeatures.operators.windows import minute_partials, rollup_horizons
from tickfeatures.session import materialize

HOUR_US = 60 * MINUTE_US
PRICES = ("price_avg", "price_max", "price_min")


def feature_drift(archived: DataFrame, live: DataFrame) -> DataFrame:
    """How far the live values of each UTC day lie from the archived ones.

    Both inputs have ``fg_name, ticker, timestamp, price_avg, price_max, price_min``.  Returns ``fg_name, ticker, feature,
    day, archived_rows, live_rows, drift``, where ``drift`` is the two-sample Kolmogorov-Smirnov distance: the greatest
    difference between the shares of values up to any price.  Series without archived rows are left out.

    The shares can differ most only at a live value or just below one, so each archived value is read once for all days.
    """
    series = ["fg_name", "ticker", "feature"]

    def counts(rows: DataFrame, day: Column) -> DataFrame:
        pairs = ", ".join(f"'{p}', {p}" for p in PRICES)
        values = rows.select("fg_name", "ticker", day.alias("day"), F.expr(f"stack({len(PRICES)}, {pairs}) AS (feature, value)"))
        return values.groupBy(*series, "day", "value").count()

    found = counts(archived, F.lit(None).cast("date")).unionByName(counts(live, F.to_date(F.timestamp_micros("timestamp"))))
    in_archive = F.when(F.col("day").isNull(), F.col("count")).otherwise(0)
    by_value = Window.partitionBy(*series).orderBy("value")
    of_day = Window.partitionBy(*series, "day")
    up_to = (Window.unboundedPreceding, Window.currentRow)
    ranked = found.withColumns({
        "archived_rows": F.sum(in_archive).over(Window.partitionBy(*series)),
        "archived": F.sum(in_archive).over(by_value.rangeBetween(*up_to)),
        "archived_here": F.sum(in_archive).over(by_value.rangeBetween(Window.currentRow, Window.currentRow)),
    }).where("day is not null and archived_rows > 0").withColumns({
        "live_rows": F.sum("count").over(of_day), "seen": F.sum("count").over(of_day.orderBy("value").rowsBetween(*up_to)),
    })
    at = F.col("archived") / F.col("archived_rows") - F.col("seen") / F.col("live_rows")
    below = (F.col("archived") - F.col("archived_here")) / F.col("archived_rows") - (F.col("seen") - F.col("count")) / F.col("live_rows")
    return ranked.groupBy(*series, "day", "archived_rows", "live_rows").agg(
        F.max(F.greatest(F.abs(at), F.abs(below))).alias("drift")
    )


def hourly_returns(ticks: DataFrame) -> DataFrame:
    """``ticker, hour, change`` for every full hour at which a ticker's price and the one an hour earlier are above 0.

    ``ticks`` has ``tick_id, ticker, ts, price``.  A price holds until the ticker's next tick, up to the last full hour
    of the table; ``hour`` counts from the epoch and ``change`` is the new price over the old one, minus 1.
    """
    us = F.unix_micros("ts")
    closes = materialize(
        ticks.groupBy("ticker", F.ceil(us / HOUR_US).alias("hour"))
        .agg(F.max_by(F.col("price").cast("double"), F.struct(us, "tick_id")).alias("price"), F.max(us).alias("newest"))
    )
    newest = closes.agg(F.max("newest")).first()[0] or 0
    in_order = Window.partitionBy("ticker").orderBy("hour")
    until = F.coalesce(F.lead("hour").over(in_order) - 1, F.lit(newest // HOUR_US))
    held = closes.withColumn("until", until).where("until >= hour").select(
        "ticker", "price", F.explode(F.sequence("hour", "until")).alias("hour")
    )
    return held.withColumn("before", F.lag("price").over(in_order)).where("price > 0 and before > 0").select(
        "ticker", "hour", (F.col("price") / F.col("before") - 1).alias("change")
    )


def price_correlations(ticks: DataFrame) -> DataFrame:
    """``ticker_a, ticker_b, hours, correlation`` of the hourly returns of every two tickers with two common hours.

    The correlation is null if the returns of either ticker are all equal.  Pairs are summed up before the shuffle, so
    that it carries one row per pair and task.
    """
    a = materialize(hourly_returns(ticks))
    b = a.select("hour", F.col("ticker").alias("ticker_b"), F.col("change").alias("change_b"))
    varies = [F.min(c) < F.max(c) for c in ("change", "change_b")]
    # corr() raises an error if one side is constant.  Rounding can carry a perfect correlation just past 1.
    correlation = F.try_divide(F.covar_pop("change", "change_b"), F.stddev_pop("change") * F.stddev_pop("change_b"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    return (
        a.withColumnRenamed("ticker", "ticker_a").join(b, "hour").where("ticker_a < ticker_b")
        .groupBy("ticker_a", "ticker_b")
        .agg(F.count("*").alias("hours"), F.when(varies[0] & varies[1], bounded).alias("correlation"))
        .where("hours >= 2")
    )


def crossing_trades(ticks: DataFrame, fast: Horizon, slow: Horizon) -> DataFrame:
    """Trades of a rule that holds a ticker while its ``fast`` average price exceeds the ``slow`` one.

    ``ticks`` has ``tick_id, ticker, ts, price``.  The rule decides at window ends that both horizons share, and trades at
    the first tick from then on.  Returns ``ticker, bought_at, buy_price, sold_at, sell_price, gain``, a row per purchase;
    the sale is null while the ticker is held, and the gain also if the price paid was not above 0.
    """
    us = F.unix_micros("ts")
    step = min(fast.slide_us, slow.slide_us)

    def average(h: Horizon) -> Column:
        return F.max(F.when(F.col("fg_name") == h.name, F.col("price_avg")))

    in_order = Window.partitionBy("ticker").orderBy("timestamp")
    decisions = (
        rollup_horizons(minute_partials(ticks), [fast, slow])
        .groupBy("ticker", "timestamp").agg(average(fast).alias("fast"), average(slow).alias("slow"))
        .where("fast is not null and slow is not null")
        .select("ticker", "timestamp", (F.col("fast") > F.col("slow")).alias("hold"))
        .withColumn("held", F.lag("hold", 1, False).over(in_order))
        .where("hold <> held")
    )
    # Decisions fall on multiples of the step, so the first tick after one is the first of its step.
    first_ticks = ticks.groupBy("ticker", (us - F.pmod(us, F.lit(step))).alias("timestamp")).agg(
        F.min(F.struct("ts", "tick_id", "price")).alias("tick")
    )
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("timestamp"))
    trades = (
        first_ticks.join(decisions, ["ticker", "timestamp"], "full")
        .withColumn("tick", F.last("tick", ignorenulls=True).over(newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where("hold is not null and tick is not null")
        .withColumn("sale", F.lead("tick").over(in_order))
        .where("hold")
    )
    bought, sold = F.col("tick.price"), F.col("sale.price")
    return trades.select(
        "ticker", F.col("tick.ts").alias("bought_at"), bought.alias("buy_price"), F.col("sale.ts").alias("sold_at"),
        sold.alias("sell_price"), F.when(bought > 0, sold.cast("double") / bought.cast("double") - 1).alias("gain"),
    )

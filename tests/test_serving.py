"""Forecasts and the online table as it was served.  All prices are made up for the test."""

import datetime as dt
import math
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from tickfeatures.config import LIVE_HORIZONS
from tickfeatures.operators import closing, forecast, windows
from tickfeatures.plans import serving

T0 = 1704067200


def at(seconds):
    return dt.datetime.fromtimestamp(T0 + seconds, dt.timezone.utc)


def test_closed_windows_equal_a_replay_tick_by_tick(spark):
    rng = random.Random(11)
    ticks, now = [], 0.0
    for _ in range(400):
        now += rng.choice([0, 0, 1, 5, 90])
        ticks.append((rng.choice("ab"), now - rng.choice([0, 0, 1, 20, 45, 400]), float(rng.randrange(1, 50)), now))
    ticks.append(("b", now + 5000.0, 1.0, now + 1))
    want, open_windows, seen = {}, {}, -1e9
    by_arrival = {}
    for t in ticks:
        by_arrival.setdefault(t[3], []).append(t)
    for arrival, landed in sorted(by_arrival.items()):
        closed_before = seen - 30
        for ticker, ts, price, _ in landed:
            seen = max(seen, ts)
            for h in LIVE_HORIZONS:
                slide, size = 60 * h.slide_minutes, 60 * h.window_minutes
                end = (math.floor(ts / slide) + 1) * slide
                while end <= ts + size:
                    if end > closed_before:
                        open_windows.setdefault((h.name, ticker, end), []).append(price)
                    end += slide
        for key in [k for k in open_windows if k[2] <= seen - 30]:
            prices = open_windows.pop(key)
            want[key] = (sum(prices) / len(prices), max(prices), min(prices), at(arrival))
    df = spark.createDataFrame([(k, at(ts), p, at(r)) for k, ts, p, r in ticks], "ticker string, ts timestamp, price float, received_at timestamp")
    got = {
        (r.fg_name, r.ticker, r.timestamp // 1_000_000 - T0): (pytest.approx(r.price_avg, rel=1e-6), r.price_max, r.price_min, r.at)
        for r in closing.closed_windows(df).withColumn("at", F.unix_micros("closed_at")).collect()
    }
    assert {k: (*v[:3], round(v[3].timestamp() * 1e6)) for k, v in want.items()} == got
    assert closing.closed_windows(df.where("false")).count() == 0


def forecasts(spark, ticks, since):
    df = spark.createDataFrame([(k, at(ts), p) for k, ts, p in ticks], "ticker string, ts timestamp, price float")
    rows = forecast.price_forecasts(windows.horizon_features(df), (T0 + since) * 1_000_000).collect()
    return {(r.ticker, r.timestamp // 1_000_000 - T0): r for r in rows}


def test_forecasts_follow_a_trend_and_ignore_later_ticks(spark):
    def price(k, s):
        return 10.0**k * (100 + 3 * math.sin(s / 1500 + k))

    ticks = [(f"t{k}", 20 * n, price(k, 20 * n)) for k in range(3) for n in range(1080)]
    ticks += [("zero", 60 * n, 0.0) for n in range(360)] + [("new", 18_000 + 30 * n, 5.0) for n in range(30)]
    got = forecasts(spark, ticks, 14_400)
    assert min(ts for _, ts in got) == 14_400
    known = [r for r in got.values() if r.actual and r.naive > 0 and r.ticker != "new"]
    error = median(abs(r.forecast - r.actual) / r.actual for r in known)
    assert error < 0.8 * median(abs(r.naive - r.actual) / r.actual for r in known)
    assert all(r.forecast == 0 for r in got.values() if r.ticker == "zero")
    assert all(math.isfinite(r.forecast) for r in got.values())
    for (ticker, ts), r in got.items():
        assert r.actual == (got[ticker, ts + 300].naive if (ticker, ts + 300) in got else None)

    cut = 16_200
    changed = forecasts(spark, [(k, ts, p if ts < cut else 7 * p) for k, ts, p in ticks], 14_400)
    early = [key for key in got if key[1] <= cut]
    assert early and all(got[key].forecast == changed[key].forecast for key in early)


def test_forecasts_of_the_feed_beat_the_current_average(spark, data_dir):
    rows = [r for r in serving.price_forecast(spark, f"{data_dir}/sf0.01").collect() if r.actual and r.actual > 0 and r.naive > 0]
    error = {c: median(abs(r[c] - r.actual) / r.actual for r in rows) for c in ("forecast", "naive")}
    assert error["forecast"] < 0.95 * error["naive"]


def test_without_training_rows_the_price_stays(spark):
    got = forecasts(spark, [("a", 60 * n, 5.0 + n) for n in range(9)], 0)
    assert got and all(r.forecast == r.naive for r in got.values())
    assert forecasts(spark, [], 0) == {}

"""Percentiles from sketches against exact ranks.  All prices are made up for the test."""

import datetime as dt
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

from tickfeatures.config import LIVE_HORIZONS
from tickfeatures.operators import prices, windows

T0 = 1704067200


def test_percentiles_have_nearly_their_rank(spark):
    rng = random.Random(5)
    # A busy ticker with thousands of ticks a window, repeated prices and strays, and one with a single tick.
    ticks = [("busy", T0 + rng.random() * 900, round(rng.gauss(100, 5)) if rng.random() < 0.3 else rng.gauss(100, 5) ** rng.choice([1, 1, 1, 3]))
             for _ in range(30_000)] + [("lone", T0 + 1.0, 7.5)]
    rows = [(k, dt.datetime.fromtimestamp(ts, dt.timezone.utc), float(p)) for k, ts, p in ticks]
    df = spark.createDataFrame(rows, "ticker string, ts timestamp, price float").repartition(6).cache()
    own = defaultdict(list)
    for r in df.collect():
        for h in LIVE_HORIZONS:
            slide = 60 * h.slide_minutes
            end = (int(r.ts.timestamp()) // slide + 1) * slide
            while end <= r.ts.timestamp() + 60 * h.window_minutes:
                own[h.name, r.ticker, end * 1_000_000].append(r.price)
                end += slide
    got = prices.price_percentiles(prices.minute_sketches(df)).collect()
    assert {(r.fg_name, r.ticker, r.timestamp) for r in got} == set(own)
    assert len(got) == windows.horizon_features(df).count()
    for r in got:
        values = sorted(own[r.fg_name, r.ticker, r.timestamp])
        n = len(values)
        assert r.ticks == n
        assert values[0] <= r.price_p05 <= r.price_p50 <= r.price_p95 <= values[-1]
        for q, price in ((0.05, r.price_p05), (0.5, r.price_p50), (0.95, r.price_p95)):
            low, high = bisect_left(values, price) + 1, bisect_right(values, price)
            assert low <= high, "not a price of the window"
            assert low - 1 - 0.01 * n <= q * n <= high + 1 + 0.01 * n

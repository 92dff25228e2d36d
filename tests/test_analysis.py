"""Drift, correlations, trades and periods of stored values on small made-up prices."""

import datetime as dt

import pytest

from tickfeatures.config import LIVE_HORIZONS
from tickfeatures.operators import analysis, store

T0 = 1704067200  # a full hour
TICKS = "tick_id long, ticker string, ts timestamp, price float"
FEATURES = "fg_name string, ticker string, timestamp long, price_avg float, price_max float, price_min float"
STORED = "commit_id long, fg_name string, fg_version int, ticker string, timestamp long, price_avg float, price_max float, price_min float, committed_at timestamp"


def at(minutes):
    return dt.datetime.fromtimestamp(T0 + minutes * 60, dt.timezone.utc)


def features(spark, values, day=0):
    return spark.createDataFrame([("f", "a", (T0 + day * 86400 + i) * 1_000_000, v, v, -v) for i, v in enumerate(values)], FEATURES)


@pytest.mark.parametrize("archived,live,apart", [
    ([1.0, 2.0, 3.0], [3.0, 1.0, 2.0, 2.0, 1.0, 3.0], 0.0),
    ([1.0, 2.0], [5.0, 6.0, 7.0], 1.0),
    ([5.0, 6.0], [1.0], 1.0),
    ([1.0, 2.0, 3.0, 4.0], [2.0, 2.0, 9.0], 1 / 3),
])
def test_drift_is_the_greatest_distance_of_the_shares(spark, archived, live, apart):
    brute = max(abs(sum(v <= x for v in archived) / len(archived) - sum(v <= x for v in live) / len(live)) for x in archived + live)
    assert brute == pytest.approx(apart)
    rows = analysis.feature_drift(features(spark, archived), features(spark, live, 1).union(features(spark, archived, 2))).collect()
    first, second = (sorted(r.feature for r in rows if r.day.day == d) for d in (2, 3))
    assert first == second == ["price_avg", "price_max", "price_min"]
    for r in rows:
        assert r.drift == pytest.approx(apart if r.day.day == 2 else 0)
        assert (r.archived_rows, r.live_rows) == (len(archived), len(live) if r.day.day == 2 else len(archived))


def test_correlations_of_hourly_returns(spark):
    prices = [100.0, 110.0, 99.0, 120.0, 60.0]
    ticks = [(i, "a", at(60 * i), p) for i, p in enumerate(prices)]
    ticks += [(10 + i, "b", at(60 * i), 3 * p) for i, p in enumerate(prices)]  # moves like a
    ticks += [(20, "flat", at(5), 7.0)]  # holds its price
    ticks += [(30, "late", at(239), 7.0)]  # one return at most
    ticks += [(40 + i, "bad", at(60 * i), p) for i, p in enumerate([1.0, 2.0, 0.0, 2.0, 3.0])]  # a price of 0 gives no return
    got = {(r.ticker_a, r.ticker_b): (r.hours, r.correlation) for r in analysis.price_correlations(spark.createDataFrame(ticks, TICKS)).collect()}
    assert got[("a", "b")] == (4, pytest.approx(1)) and abs(got[("a", "b")][1]) <= 1
    assert got[("a", "flat")] == (3, None)
    assert got[("a", "bad")] == (2, pytest.approx(1))
    assert not any("late" in pair for pair in got)
    assert analysis.price_correlations(spark.createDataFrame([], TICKS)).count() == 0


def test_trades_follow_the_crossing_averages(spark):
    path = [10.0] * 7 + [20.0] * 7 + [5.0] * 7 + [30.0]
    ticks = [(i, "a", 10 * i + 5, p) for i, p in enumerate(path)]
    ticks += [(100, "a", 80, 21.0), (99, "a", 80, 22.0)]  # at the instant of a decision, the smaller id comes first
    held, want = False, []
    for end in range(10, 300, 10):
        fast, slow = ([p for _, _, m, p in ticks if end - size <= m < end] for size in (10, 60))
        following = sorted((m, i, p) for i, _, m, p in ticks if m >= end)
        if fast and (sum(fast) / len(fast) > sum(slow) / len(slow)) != held:
            held = not held
            if following:
                want.append((held, following[0][0], following[0][2]))
    assert want == [(True, 80, 22.0), (False, 135, 20.0)]  # equal averages sell
    frame = spark.createDataFrame([(i, k, at(m), p) for i, k, m, p in ticks], TICKS)
    [r] = analysis.crossing_trades(frame, *LIVE_HORIZONS[1:]).collect()
    assert (r.bought_at.timestamp(), r.buy_price) == (at(80).timestamp(), 22.0)
    assert (r.sold_at.timestamp(), r.sell_price) == (at(135).timestamp(), 20.0)
    assert r.gain == pytest.approx(20 / 22 - 1)


def test_periods_of_stored_values(spark):
    nan = float("nan")
    writes = [(1, 1.0, 0), (2, 1.0, 1), (3, None, 2), (4, None, 3), (5, nan, 4), (6, nan, 5), (7, 1.0, 6), (8, 3.0, 7), (9, 2.0, 7)]
    rows = [(c, "f", 6, "a", 0, v, 1.0, 1.0, at(m)) for c, v, m in writes]
    frame = spark.createDataFrame(rows + rows[:3], STORED)
    periods = store.value_periods(frame).orderBy("valid_from").collect()
    minutes = [int(r.valid_from.timestamp() - T0) // 60 for r in periods]
    assert minutes == [0, 2, 4, 6, 7]
    assert [str(r.price_avg) for r in periods] == ["1.0", "None", "nan", "1.0", "2.0"]
    assert [r.valid_to for r in periods] == [r.valid_from for r in periods[1:]] + [None]
    for m in range(8):
        then = [r for r in periods if r.valid_from.timestamp() <= at(m).timestamp() and (not r.valid_to or r.valid_to.timestamp() > at(m).timestamp())]
        now = store.compact_history(frame.where(frame.committed_at <= at(m))).collect()
        assert [str(r.price_avg) for r in then] == [str(r.price_avg) for r in now]

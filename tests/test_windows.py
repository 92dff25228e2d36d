"""Window features: edges, numeric cases, roll-up equality and plan shape."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickfeatures.config import LIVE_HORIZONS, Horizon
from tickfeatures.operators import windows

H5, H10, H60 = LIVE_HORIZONS
T0 = 1704067200
SCHEMA = "ticker string, ts timestamp, price float"


def ticks(spark, rows):
    return spark.createDataFrame(
        [(k, dt.datetime.fromtimestamp(T0 + s, dt.timezone.utc), float(p)) for k, s, p in rows], SCHEMA
    )


def rows_by_end(df):
    return {(r.timestamp // 1_000_000 - T0): (r.price_avg, r.price_max, r.price_min) for r in df.collect()}


EDGE = [("a", 10, 10), ("a", 50, 30), ("a", 60, 20), ("a", 300, 40)]


@pytest.mark.parametrize("plan", ["direct", "rollup"])
def test_window_edges(spark, plan):
    t = ticks(spark, EDGE)

    def run(h):
        if plan == "direct":
            return windows.window_features(t, h)
        return windows.rollup_windows(windows.minute_partials(t), h)

    got5 = rows_by_end(run(H5))
    assert {e: got5[e] for e in (60, 120, 180, 240, 300)} == {e: (20, 30, 10) for e in (60, 120, 180, 240, 300)}
    assert got5[360] == (30, 40, 20)
    assert all(got5[e] == (40, 40, 40) for e in (420, 480, 540, 600))
    assert len(got5) == 10
    assert rows_by_end(run(H10)) == {300: (20, 30, 10), 600: (25, 40, 10), 900: (40, 40, 40)}
    assert rows_by_end(run(H60)) == {e: (25, 40, 10) for e in (600, 1200, 1800, 2400, 3000, 3600)}


def test_numeric_edges(spark):
    neg = rows_by_end(windows.window_features(ticks(spark, [("a", 10, -2), ("a", 20, -1)]), H5))
    assert neg[60] == (-1.5, -1, -2)
    rep = rows_by_end(windows.window_features(ticks(spark, [("a", 10, 10), ("a", 10, 10), ("a", 20, 40)]), H5))
    assert rep[60][0] == 20
    two = windows.window_features(ticks(spark, [("a", 10, 10), ("b", 10, 30)]), H5).where("timestamp = %d" % ((T0 + 60) * 1_000_000))
    assert {r.ticker: r.price_avg for r in two.collect()} == {"a": 10, "b": 30}
    empty = windows.window_features(ticks(spark, []), H5)
    assert empty.count() == 0
    assert empty.columns == ["ticker", "timestamp", "price_avg", "price_max", "price_min"]


def test_long_sum_stays_accurate(spark):
    import numpy as np

    df = spark.range(100_000).select(
        F.lit("a").alias("ticker"), F.timestamp_seconds(F.lit(T0 + 10)).alias("ts"), F.lit(2000.37).cast("float").alias("price")
    )
    r = windows.window_features(df, H5).first()
    assert r.price_avg == pytest.approx(float(np.float32(2000.37)), abs=0)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 7200), st.integers(-50, 50)), max_size=40))
def test_rollup_equals_direct(spark, rows):
    t = ticks(spark, rows)
    for h in (*LIVE_HORIZONS, Horizon("odd", 15, 5), Horizon("tumble", 1, 1)):
        direct = sorted(windows.window_features(t, h).collect())
        rolled = sorted(windows.rollup_windows(windows.minute_partials(t), h).collect())
        assert direct == rolled
        for r in direct:
            assert r.price_min <= r.price_avg <= r.price_max
            assert r.timestamp % h.slide_us == 0
    n = len(rows)
    total = windows.window_features(t, H5).count()
    assert total <= 5 * n


def expands_after_shuffles(df) -> bool:
    """Whether rows are expanded into their windows only where no shuffle follows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.index("Generate inline") < plan.index("Exchange")


def test_ticks_of_many_keys_are_shuffled_once_and_give_the_same_windows(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randrange(-9000, 90_000), rnd.randrange(-9, 99)) for _ in range(900)]
    rows += [("a", s, p) for s in (3540, 3599, 3600, 3601, 3660) for p in (1, 1, float("nan"))]
    odd = spark.createDataFrame([("a", None, 5.0), ("b", dt.datetime(2024, 1, 1), None), (None, None, None)], SCHEMA)
    t = ticks(spark, rows).union(odd)
    for h in (*LIVE_HORIZONS, Horizon("uneven", 7, 2), Horizon("tumble", 1, 1)):
        got, want = windows.window_features(t, h, many_keys=True), windows.window_features(t, h)
        assert got.columns == want.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
        assert expands_after_shuffles(got)
    assert windows.window_features(ticks(spark, []), H5, many_keys=True).count() == 0


def test_minutes_are_shuffled_before_they_are_expanded_into_windows(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", None]), rnd.randrange(-90_000, 200_000), rnd.randrange(-9, 99)) for _ in range(900)]
    t = ticks(spark, rows + rows[:50])
    got = windows.horizon_features(t)
    for h in LIVE_HORIZONS:
        assert sorted(map(str, got.where(F.col("fg_name") == h.name).drop("fg_name").collect())) == sorted(map(str, windows.window_features(t, h).collect()))
    assert expands_after_shuffles(got)


def test_nested_events_constant(spark):
    f = windows.with_nested_events(windows.window_features(ticks(spark, EDGE), H5))
    assert {tuple(tuple(e) for e in r.events) for r in f.collect()} == {(("sku-1", 123),)}


def test_missing_windows(spark):
    f = windows.window_features(ticks(spark, [("a", 10, 1), ("a", 600, 2)]), H5)
    got = sorted(r.timestamp // 1_000_000 - T0 for r in windows.missing_windows(f, H5).collect())
    assert got == [360, 420, 480, 540, 600]



@pytest.mark.parametrize("bucket_min", [7, 60, 1440])
def test_missing_windows_brute_force(spark, bucket_min):
    # made-up window ends in minutes per key, with a repeated row, one-row keys and gaps that span buckets
    ends = {"a": [0, 1, 5, 6, 6, 30, 31, 90], "b": [3], "c": [10, 12, 13, 14, 40], "d": [2, 3, 4]}
    rows = [(k, T0 * 1_000_000 + m * 60_000_000) for k, ms in ends.items() for m in ms]
    f = spark.createDataFrame(rows, "ticker string, timestamp long")
    got = sorted(
        (r.ticker, (r.timestamp - T0 * 1_000_000) // 60_000_000)
        for r in windows.missing_windows(f, Horizon("1/1", 1, 1), bucket_us=bucket_min * 60_000_000).collect()
    )
    want = sorted((k, m) for k, ms in ends.items() for m in range(min(ms), max(ms) + 1) if m not in ms)
    assert got == want



@pytest.mark.parametrize("bucket_min", [7, 1440])
def test_window_coverage_brute_force(spark, bucket_min):
    # made-up window ends in minutes per (table, key); day 1 starts at minute 1440; key c has a three-day gap
    hs = [Horizon("one", 1, 1), Horizon("five", 5, 5)]
    ends = {("one", "a"): [0, 1, 5, 1438, 1441], ("one", "b"): [7], ("five", "a"): [0, 10, 15, 1445, 1460],
            ("one", "c"): [100, 4440]}
    rows = [(t, k, T0 * 1_000_000 + m * 60_000_000) for (t, k), ms in ends.items() for m in ms]
    f = spark.createDataFrame(rows, "fg_name string, ticker string, timestamp long")
    got = sorted(
        (r.fg_name, r.ticker, (r.day_start - T0 * 1_000_000) // 86_400_000_000, r.windows, r.missing_windows, r.coverage)
        for r in windows.window_coverage(f, hs, bucket_us=bucket_min * 60_000_000)
        .withColumn("day_start", F.unix_micros("day_start")).collect()
    )
    step = {"one": 1, "five": 5}
    want = {}
    for (t, k), ms in ends.items():
        for m in range(min(ms), max(ms) + 1, step[t]):
            n, miss = want.get((t, k, m // 1440), (0, 0))
            want[(t, k, m // 1440)] = (n + (m in ms), miss + (m not in ms))
    assert got == sorted((*key, n, miss, n / (n + miss)) for key, (n, miss) in want.items())


def test_one_shuffle_per_horizon(spark, data_dir, tmp_path):
    from tickfeatures.plans import events

    df = events.events_price_5_min(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, plan
    assert "Expand" in plan
    read_schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "props" not in read_schema and "event_id" not in read_schema, read_schema




def test_coverage_agrees_with_missing_windows(spark, data_dir):
    from tickfeatures.plans import horizons

    base = f"{data_dir}/sf0.01"
    cov = horizons.window_coverage(spark, base).where(F.col("fg_name") == H5.name)
    totals = cov.agg(F.sum("windows").alias("w"), F.sum("missing_windows").alias("m")).first()
    assert totals.m == horizons.missing_windows(spark, base).count()
    assert totals.w == horizons.price_5_min(spark, base).count()


@pytest.mark.parametrize("name", ["missing_windows", "window_coverage"])
def test_gap_search_reads_features_once(spark, data_dir, name):
    from tickfeatures.plans import horizons

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = getattr(horizons, name)(spark, f"{data_dir}/sf0.001")
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("FileScan parquet") == 1, plan
    assert "ReusedExchange" in plan, plan


def test_window_counts_total_ticks_times_windows(spark, data_dir):
    from tickfeatures.plans import feed, horizons

    base = f"{data_dir}/sf0.001"
    n = feed.decode_ticks(spark, base).count()
    rows = horizons.horizon_rollup(spark, base)
    totals = {r.fg_name: r.total for r in rows.groupBy("fg_name").agg(F.sum("tick_count").alias("total")).collect()}
    assert totals == {h.name: n * (h.window_minutes // h.slide_minutes) for h in LIVE_HORIZONS}
    partials = horizons.minute_partials(spark, base)
    assert partials.agg(F.sum("tick_count")).first()[0] == n


@settings(max_examples=20, deadline=None)
@given(
    ends=st.dictionaries(st.sampled_from("abc"), st.lists(st.integers(0, 4000), min_size=1, max_size=12), min_size=1),
    bucket_min=st.sampled_from([1, 7, 60, 1440]),
)
def test_missing_windows_random(spark, ends, bucket_min):
    # made-up window ends in minutes per key, repeats allowed
    rows = [(k, T0 * 1_000_000 + m * 60_000_000) for k, ms in ends.items() for m in ms]
    f = spark.createDataFrame(rows, "ticker string, timestamp long")
    got = sorted(
        (r.ticker, (r.timestamp - T0 * 1_000_000) // 60_000_000)
        for r in windows.missing_windows(f, Horizon("1/1", 1, 1), bucket_us=bucket_min * 60_000_000).collect()
    )
    want = sorted((k, m) for k, ms in ends.items() for m in range(min(ms), max(ms) + 1) if m not in ms)
    assert got == want


@settings(max_examples=20, deadline=None)
@given(
    one=st.lists(st.integers(0, 5000), min_size=1, max_size=10),
    ten=st.lists(st.integers(0, 500), min_size=1, max_size=10),
    bucket_min=st.sampled_from([7, 1440]),
)
def test_window_coverage_random(spark, one, ten, bucket_min):
    # made-up window ends: table "one" every minute, table "ten" every 10 minutes (ends as multiples)
    hs = [Horizon("one", 1, 1), Horizon("ten", 10, 10)]
    ends = {"one": sorted(set(one)), "ten": sorted({m * 10 for m in ten})}
    rows = [(t, "a", T0 * 1_000_000 + m * 60_000_000) for t, ms in ends.items() for m in ms]
    f = spark.createDataFrame(rows, "fg_name string, ticker string, timestamp long")
    got = sorted(
        (r.fg_name, (r.day_start - T0 * 1_000_000) // 86_400_000_000, r.windows, r.missing_windows)
        for r in windows.window_coverage(f, hs, bucket_us=bucket_min * 60_000_000)
        .withColumn("day_start", F.unix_micros("day_start")).collect()
    )
    want = {}
    for t, ms in ends.items():
        step = 1 if t == "one" else 10
        for m in range(min(ms), max(ms) + 1, step):
            n, miss = want.get((t, m // 1440), (0, 0))
            want[(t, m // 1440)] = (n + (m in ms), miss + (m not in ms))
    assert got == sorted((*key, n, miss) for key, (n, miss) in want.items())

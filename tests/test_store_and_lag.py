"""Feature tables, store upkeep and lag reports against brute-force answers."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickfeatures.config import RangeCheck
from tickfeatures.operators import store, validation
from tickfeatures.plans import lag


def test_range_report_counts(spark):
    vals = [-1.5, -1.0, -0.5, 0.0, 0.01, None]
    df = spark.createDataFrame([("t", v) for v in vals], "fg_name string, price_avg float")
    r = validation.range_report(df, RangeCheck("price_avg", -1.0, 0.0)).first()
    assert (r.rows, r.null_values, r.violations, r.success) == (6, 1, 2, False)


def test_compaction_tie_breaks(spark):
    # made-up store rows: two commits at the same time, then a tie settled by values
    rows = [
        (1, "f", 6, "a", 60, 1.0, 2.0, 0.5, "2024-03-01 00:00:00"),
        (2, "f", 6, "a", 60, 1.5, 2.0, 0.5, "2024-03-01 00:00:00"),
        (2, "f", 6, "a", 60, None, None, None, "2024-03-01 00:00:00"),
        (3, "f", 6, "b", 60, 1.0, 1.0, 1.0, "2024-03-01 00:00:00"),
        (3, "f", 6, "b", 60, 1.0, 1.1, 1.0, "2024-03-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "commit_id long, fg_name string, fg_version int, ticker string, timestamp long, "
                                     "price_avg float, price_max float, price_min float, committed_at string")
    df = df.withColumn("committed_at", F.to_timestamp("committed_at"))
    got = {r.ticker: (r.price_avg, r.price_max) for r in store.compact_history(df).collect()}
    assert got == {"a": (1.5, 2.0), "b": (1.0, pytest.approx(1.1))}
    conflicts = {r.ticker: (r.writes, r.versions) for r in store.conflicting_rewrites(df).collect()}
    assert conflicts == {"a": (3, 3), "b": (2, 2)}


def test_lag_quantiles_within_rank_error(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = lag.approx_lag_quantiles(spark, base).toPandas().set_index("ticker")
    t = lag.ticks_with_arrival(spark, base).select(
        "ticker", ((F.unix_micros("received_at") - F.unix_micros("ts")) / 1e6).alias("lag")
    ).toPandas()
    for ticker, g in t.groupby("ticker"):
        lags = sorted(g["lag"])
        n = len(lags)
        row = got.loc[ticker]
        assert row.ticks == n
        for q, col in ((0.5, "lag_p50"), (0.95, "lag_p95"), (0.99, "lag_p99")):
            v = row[col]
            lo = sum(1 for x in lags if x < v)
            hi = sum(1 for x in lags if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (ticker, col)
        assert row.lag_p50 <= row.lag_p95 <= row.lag_p99


def test_late_ticks_brute_force(spark):
    # made-up arrivals: (frame, ticker, event second, arrival second)
    arrivals = [(1, "a", 100, 101), (2, "a", 50, 102), (3, "b", 200, 103), (4, "a", 150, 104),
                (5, "b", 180, 104), (6, "a", 169, 105), (7, "a", 300, 3700), (8, "b", 10, 3701)]
    df = spark.createDataFrame(arrivals, "frame_id long, ticker string, t long, r long").select(
        "frame_id", "ticker", F.timestamp_seconds("t").alias("ts"), F.timestamp_seconds("r").alias("received_at")
    )
    from tickfeatures.operators.lag import late_ticks

    got = {r.frame_id: r.behind_us for r in late_ticks(df).collect()}
    want = {}
    for f, _, t, r in arrivals:
        earlier = [t2 for _, _, t2, r2 in arrivals if r2 < r]
        if earlier and t < max(earlier) - 30:
            want[f] = (max(earlier) - t) * 1_000_000
    assert got == want
    assert pd.Series(list(got)).is_unique



def test_late_tick_alerts_brute_force(spark):
    # made-up arrivals: (frame, ticker, event second, arrival second); several land at one instant,
    # and hour 1 of ticker "b" holds no late tick
    arrivals = [(1, "a", 100, 101), (2, "a", 50, 102), (3, "b", 200, 103), (4, "a", 150, 104),
                (5, "b", 180, 104), (6, "a", 169, 105), (7, "a", 3700, 3700), (8, "b", 10, 3701),
                (9, "a", 20, 3701), (10, "b", 3695, 3702), (11, "a", 3690, 3702)]
    df = spark.createDataFrame(arrivals, "frame_id long, ticker string, t long, r long").select(
        "frame_id", "ticker", F.timestamp_seconds("t").alias("ts"), F.timestamp_seconds("r").alias("received_at")
    )
    from tickfeatures.operators.lag import late_tick_alerts

    rows = late_tick_alerts(df).withColumn("hour_start", F.unix_seconds("hour_start")).collect()
    got = {(r.ticker, r.hour_start): (r.ticks, r.late_ticks, r.late_share, r.max_behind_us) for r in rows}
    hours: dict = {}
    for _, k, t, r in arrivals:
        earlier = [t2 for _, _, t2, r2 in arrivals if r2 < r]
        behind = max(earlier) - t if earlier else None
        n, late, worst = hours.get((k, t // 3600 * 3600), (0, 0, None))
        if behind is not None and behind > 30:
            late, worst = late + 1, max(worst or 0, behind * 1_000_000)
        hours[(k, t // 3600 * 3600)] = (n + 1, late, worst)
    want = {key: (n, late, late / n, worst) for key, (n, late, worst) in hours.items() if late}
    assert got == want
    assert ("b", 3600) not in got
    over_half = {(r.ticker, r.late_share) for r in late_tick_alerts(df, min_share=0.5).collect()}
    assert over_half == {(k[0], v[2]) for k, v in want.items() if v[2] > 0.5} and over_half


def test_merge_twice_is_the_same(spark, data_dir):
    from tickfeatures.plans.store import new_live_rows, store_rows

    base = f"{data_dir}/sf0.001"
    new = new_live_rows(spark, base)
    once = store.merge_features(store_rows(spark, base), new)
    stored_again = once.select(
        *store.STORE_KEY, F.lit(None).cast("timestamp").alias("committed_at"),
        F.lit(None).cast("long").alias("commit_id"), *store.VALUES,
    )
    twice = store.merge_features(stored_again, new)
    assert sorted(once.drop("source").collect()) == sorted(twice.drop("source").collect())
    assert once.count() == once.select(*store.STORE_KEY).distinct().count()


def test_hot_lookup_buckets_split_without_changing_answers(spark, data_dir):
    from tickfeatures.functions.columns import normalise_ticker
    from tickfeatures.sources.tables import read_table

    base = f"{data_dir}/odd"
    requests = read_table(spark, base, "lookup_requests").withColumn("ticker", normalise_ticker("ticker"))
    rows = read_table(spark, base, "store_rows")
    whole = sorted(store.as_of_lookup(requests, rows).collect())
    split = sorted(store.as_of_lookup(requests, rows, max_requests_per_task=1).collect())
    assert whole == split
    assert len(whole) == requests.count()


def test_online_view_in_one_pass_equals_two(spark, data_dir):
    from tickfeatures.sources.tables import read_table

    rows = read_table(spark, f"{data_dir}/odd", "store_rows")
    two = sorted(store.online_view(store.compact_history(rows)).collect())
    one = sorted(store.online_view_of_rows(rows).collect())
    assert one == two


def test_store_checks_follow_each_declaration(spark):
    # made-up store rows for four table versions: checked, unchecked, open-ended and undeclared
    rows = [
        (1, "t", 1, "a", 60, -0.5, 0.0, -1.0),
        (1, "t", 1, "a", 120, 0.5, 1.0, 0.0),
        (2, "t", 1, "a", 180, None, None, None),
        (1, "t", 2, "a", 60, 5.0, 6.0, 4.0),
        (1, "t", 3, "a", 60, -3.0, 1.0, -4.0),
        (1, "t", 3, "a", 120, 3.0, 4.0, 2.0),
        (1, "t", 9, "a", 60, 1.0, 1.0, 1.0),
    ]
    store_df = spark.createDataFrame(
        rows, "commit_id long, fg_name string, fg_version int, ticker string, timestamp long, "
              "price_avg float, price_max float, price_min float",
    )
    specs = spark.createDataFrame(
        [("t", 1, "price_avg", -1.0, 0.0), ("t", 2, None, None, None), ("t", 3, "price_min", 0.0, None)],
        "fg_name string, fg_version int, expect_column string, expect_min double, expect_max double",
    )
    got = {r.fg_version: (r.rows, r.checked, r.violations, r.success)
           for r in validation.report_by_spec(store_df, specs).collect()}
    assert got == {1: (3, 2, 1, False), 2: (1, 0, 0, True), 3: (2, 2, 1, False), 9: (1, None, None, None)}
    per_commit = {(r.commit_id, r.fg_version): r.violations
                  for r in validation.report_by_spec(store_df, specs, ["commit_id", "fg_name", "fg_version"]).collect()}
    assert per_commit[(1, 1)] == 1 and per_commit[(2, 1)] == 0


def test_late_tick_alerts_count_before_the_shuffle(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = lag.late_tick_alerts(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    cut = plan.index("Exchange hashpartitioning(ticker")
    # the tree prints the final aggregate above the shuffle and its partial step below it
    assert "HashAggregate" in plan[:cut] and "partial_count" in plan[cut:], plan

"""Every job with a SQL statement of its result matches DuckDB over the same tables."""

import pytest

from compare import diff, duckdb_over, spark_rows, sql_rows
from tickfeatures.plans import analysis, backfill, events, feed, horizons, jobs, lag, products, serving, store, streams

CASES = [
    (feed.decode_ticks, feed.DECODE_TICKS_SQL),
    (feed.rejected_frames, feed.REJECTED_FRAMES_SQL),
    (feed.reject_counts, feed.REJECT_COUNTS_SQL),
    (feed.message_type_counts, feed.MESSAGE_TYPE_COUNTS_SQL),
    (feed.select_products, feed.SELECT_PRODUCTS_SQL),
    (feed.redelivered_frames, feed.REDELIVERED_FRAMES_SQL),
    (lag.arrival_lag_profile, lag.ARRIVAL_LAG_PROFILE_SQL),
    (lag.late_ticks, lag.LATE_TICKS_SQL),
    (lag.late_tick_alerts, lag.LATE_TICK_ALERTS_SQL),
    (horizons.price_5_min, horizons.PRICE_5_MIN_SQL),
    (horizons.price_10_min, horizons.PRICE_10_MIN_SQL),
    (horizons.price_60_min, horizons.PRICE_60_MIN_SQL),
    (horizons.all_horizons, horizons.ALL_HORIZONS_SQL),
    (horizons.minute_partials, horizons.MINUTE_PARTIALS_SQL),
    (horizons.horizon_rollup, horizons.HORIZON_ROLLUP_SQL),
    (horizons.nested_events_column, horizons.NESTED_EVENTS_COLUMN_SQL),
    (horizons.spec_driven_windows, horizons.SPEC_DRIVEN_WINDOWS_SQL),
    (horizons.missing_windows, horizons.MISSING_WINDOWS_SQL),
    (horizons.window_coverage, horizons.WINDOW_COVERAGE_SQL),
    (horizons.time_weighted_price, horizons.TIME_WEIGHTED_PRICE_SQL),
    (horizons.latest_features, horizons.LATEST_FEATURES_SQL),
    (events.events_price_5_min, events.EVENTS_PRICE_5_MIN_SQL),
    (events.events_price_10_min, events.EVENTS_PRICE_10_MIN_SQL),
    (events.events_price_60_min, events.EVENTS_PRICE_60_MIN_SQL),
    (events.events_user_price_5_min, events.EVENTS_USER_PRICE_5_MIN_SQL),
    (events.events_frames_roundtrip, events.EVENTS_FRAMES_ROUNDTRIP_SQL),
    (products.ticks_after_delisting, products.TICKS_AFTER_DELISTING_SQL),
    (products.quote_currency_minute_activity, products.QUOTE_CURRENCY_MINUTE_ACTIVITY_SQL),
    (store.store_history_compaction, store.STORE_HISTORY_COMPACTION_SQL),
    (store.store_time_travel, store.STORE_TIME_TRAVEL_SQL),
    (store.online_view, store.ONLINE_VIEW_SQL),
    (store.conflicting_rewrites, store.CONFLICTING_REWRITES_SQL),
    (store.store_freshness, store.STORE_FRESHNESS_SQL),
    (store.store_consistency_violations, store.STORE_CONSISTENCY_VIOLATIONS_SQL),
    (store.online_lookup, store.ONLINE_LOOKUP_SQL),
    (serving.online_lookup_latency, serving.ONLINE_LOOKUP_LATENCY_SQL),
    (store.validate_store_by_spec, store.VALIDATE_STORE_BY_SPEC_SQL),
    (store.validation_per_commit, store.VALIDATION_PER_COMMIT_SQL),
    (analysis.feature_drift, analysis.FEATURE_DRIFT_SQL),
    (analysis.price_correlation, analysis.PRICE_CORRELATION_SQL),
    (analysis.price_backtest, analysis.PRICE_BACKTEST_SQL),
    (backfill.candles, backfill.CANDLES_SQL),
    (backfill.backfill_tick_quality, backfill.BACKFILL_TICK_QUALITY_SQL),
    (backfill.backfill_ticker_normalisation, backfill.BACKFILL_TICKER_NORMALISATION_SQL),
    (backfill.backfill_vs_live_diff, backfill.BACKFILL_VS_LIVE_DIFF_SQL),
    (jobs.feature_table_setup, jobs.FEATURE_TABLE_SETUP_SQL),
    (jobs.frame_decode_job, jobs.FRAME_DECODE_JOB_SQL),
    (jobs.quarantine_table, feed.REJECTED_FRAMES_SQL),
    (jobs.eth_usd_features, jobs.ETH_USD_FEATURES_SQL),
    (jobs.backfill_features, backfill.BACKFILL_FEATURES_SQL),
    (jobs.full_history_build, jobs.FULL_HISTORY_BUILD_SQL),
    (jobs.merge_new_features, jobs.MERGE_NEW_FEATURES_SQL),
    (jobs.validate_range, jobs.VALIDATE_RANGE_SQL),
    (streams.feature_stream_job, streams.FEATURE_STREAM_JOB_SQL),
    (streams.stream_decode_to_ticks, streams.STREAM_DECODE_TO_TICKS_SQL),
    (streams.stream_restart, streams.STREAM_RESTART_SQL),
    (streams.run_live_job, streams.RUN_LIVE_JOB_SQL),
    (streams.per_ticker_live_job, streams.PER_TICKER_LIVE_JOB_SQL),
    (streams.events_stream_price_5_min, streams.EVENTS_STREAM_PRICE_5_MIN_SQL),
    (streams.stream_validation_metrics, streams.STREAM_VALIDATION_METRICS_SQL),
    (streams.stream_online_view, streams.STREAM_ONLINE_VIEW_SQL),
    (streams.stream_reject_counts, streams.STREAM_REJECT_COUNTS_SQL),
    (streams.stream_late_ticks, streams.STREAM_LATE_TICKS_SQL),
    (streams.late_data_repair, streams.LATE_DATA_REPAIR_SQL),
    (streams.watermark_dropped_ticks, streams.WATERMARK_DROPPED_TICKS_SQL),
    (streams.watermark_sizing, streams.WATERMARK_SIZING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    base = f"{data_dir}/sf0.001"
    cols, got = spark_rows(job(spark, base))
    want = sql_rows(duckdb_over(base), sql, cols)
    assert got == want, diff(got, want)


ODD_CASES = [c for c in CASES if c[0].__name__ in {
    "decode_ticks", "rejected_frames", "message_type_counts", "price_5_min", "late_ticks", "late_tick_alerts", "window_coverage", "online_lookup",
    "online_lookup_latency", "time_weighted_price", "per_ticker_live_job",
    "store_history_compaction", "store_consistency_violations", "backfill_tick_quality", "feature_stream_job",
    "watermark_dropped_ticks", "validation_per_commit", "ticks_after_delisting", "store_time_travel", "feature_drift", "price_correlation", "price_backtest",
}]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[j.__name__ for j, _ in ODD_CASES])
def test_matches_sql_on_odd_rows(spark, data_dir, job, sql):
    base = f"{data_dir}/odd"
    cols, got = spark_rows(job(spark, base))
    want = sql_rows(duckdb_over(base), sql, cols)
    assert got == want, diff(got, want)

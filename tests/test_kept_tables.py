"""Tables stored as several part files, and jobs that run twice over the same tables."""

import os
import subprocess
import sys

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import spark_rows, sql_rows
from tickfeatures import session
from tickfeatures.plans import backfill, jobs, store, streams

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="module")
def parted(spark, data_dir, tmp_path_factory):
    """The tables of the smallest folder, each written as a folder of part files."""
    folder = str(tmp_path_factory.mktemp("parted"))
    for name in ("feed_frames", "events", "feature_specs"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    streams.stream_decode_to_ticks, streams.stream_reject_counts, streams.stream_validation_metrics,
    streams.stream_online_view, streams.events_stream_price_5_min,
], ids=lambda j: j.__name__)
def test_streams_read_tables_of_part_files(spark, data_dir, parted, job):
    columns, got = spark_rows(job(spark, parted))
    assert got and got == spark_rows(job(spark, f"{data_dir}/sf0.001"))[1]


@pytest.mark.parametrize("job", [
    jobs.feature_table_setup, jobs.backfill_features, jobs.merge_new_features, jobs.full_history_build,
    store.store_history_compaction, store.online_view,
], ids=lambda j: j.__name__)
def test_a_second_run_adds_no_table_and_no_row(spark, data_dir, job):
    base = f"{data_dir}/sf0.001"
    first = spark_rows(job(spark, base))[1]
    tables = {d.name: len(spark.catalog.listTables(d.name)) for d in spark.catalog.listDatabases()}
    assert spark_rows(job(spark, base))[1] == first
    assert {d.name: len(spark.catalog.listTables(d.name)) for d in spark.catalog.listDatabases()} == tables


def test_candles_of_hand_made_ticks(spark, tmp_path):
    ticks = "tick_id bigint, ticker string, ts string, price float, size double"
    rows = [
        (2, " A-B", "2024-01-01 00:00:01", 10.0, 1.0), (1, "a-b", "2024-01-01 00:00:01", 8.0, 1.0),
        (3, "a-b", "2024-01-01 00:04:59", 12.0, 2.0), (3, "a-b", "2024-01-01 00:04:59", 12.0, 2.0),
        (4, "a-b", "2024-01-01 00:05:00", 9.0, 0.0), (5, "a-b", "2024-01-01 00:05:00", 99.0, -1.0),
        (6, "a-b", None, 99.0, 1.0), (7, "a-b", "2024-01-01 00:05:00", float("nan"), 1.0),
    ]
    spark.createDataFrame(rows, ticks).withColumn("ts", F.col("ts").cast("timestamp")).write.parquet(
        str(tmp_path / "tick_backfill.parquet"))
    got = {(r.minutes, r.candle_start // 60_000_000 % 60): r[3:] for r in backfill.candles(spark, str(tmp_path)).collect()}
    assert got[5, 0] == (8.0, 12.0, 8.0, 12.0, 3, 4.0, 10.5)
    assert got[5, 5] == (9.0, 9.0, 9.0, 9.0, 1, 0.0, None)
    assert got[10, 0] == got[60, 0] == (8.0, 12.0, 8.0, 9.0, 4, 4.0, 10.5)


def test_live_command_starts_resumes_and_repeats_nothing(spark, tmp_path, data_dir):
    frames = spark.read.parquet(f"{data_dir}/sf0.001/feed_frames.parquet")
    middle = frames.agg(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "live")
    command = [sys.executable, "-m", "tickfeatures", "live", landing, folder, "--product", "ETH-USD", "--once",
               "--master", "local[2]"]
    counts = []
    for part in (F.col("received_at") < middle, F.col("received_at") >= middle, F.lit(False)):
        frames.where(part).write.mode("append").parquet(landing)
        subprocess.run(command, capture_output=True, check=True, cwd=ROOT)
        rows = spark.read.parquet(f"{folder}/tables/eth_usd_price_5_min_v6")
        assert rows.count() == rows.select("ticker", "timestamp").distinct().count()
        assert {r.ticker for r in rows.select("ticker").distinct().collect()} == {"eth-usd"}
        counts.append(rows.count())
    assert 0 < counts[0] < counts[1] == counts[2]


def test_an_upsert_rewrites_only_the_days_of_new_rows(spark, data_dir, tmp_path):
    base, source = str(tmp_path), f"{data_dir}/sf0.001"
    frames = spark.read.parquet(f"{source}/feed_frames.parquet")
    spark.read.parquet(f"{source}/store_rows.parquet").write.parquet(f"{base}/store_rows.parquet")
    folder = session.job_folder(spark, "merge_new_features", base).removeprefix("file:")

    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}

    def day(path):
        return path.split("day=")[1][:10]

    # The feed covers two days; then its first day is all that is left of it.
    for part in (frames, frames.where("received_at < timestamp'2024-03-05'")):
        before = files() if os.path.isdir(folder) else {}
        part.write.mode("overwrite").parquet(f"{base}/feed_frames.parquet")
        columns, got = spark_rows(jobs.merge_new_features(spark, base))
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for name in ("feed_frames", "store_rows"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet/*.parquet')")
        assert got == sql_rows(con, jobs.MERGE_NEW_FEATURES_SQL, columns)
    after = files()
    same = {day(p) for p in before if after.get(p) == before[p]}
    assert {"2024-03-01", "2024-03-02"} <= same
    assert not same & {"2024-03-04", "2024-03-05"}

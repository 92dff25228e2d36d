"""Streaming behaviour: watermark closing, late ticks, restarts and deliveries.

All ticks below are made up for the test.
"""

import datetime as dt
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tickfeatures.config import LIVE_HORIZONS, WATERMARK_DELAY
from tickfeatures.operators import windows
from tickfeatures.streaming import deliveries

H5 = LIVE_HORIZONS[0]
T0 = 1704067200
TICK_SCHEMA = "ticker string, ts timestamp, price float"


def at(seconds):
    return dt.datetime.fromtimestamp(T0 + seconds, dt.timezone.utc)


class Stream:
    """A 5/1 feature stream over a landing folder, drained after each delivery."""

    def __init__(self, spark, folder, name):
        self.spark, self.landing, self.name = spark, f"{folder}/landing", name
        self.spark.createDataFrame([], TICK_SCHEMA).write.parquet(self.landing)
        src = spark.readStream.schema(TICK_SCHEMA).parquet(self.landing)
        rows = windows.window_features(src.withWatermark("ts", WATERMARK_DELAY), H5)
        self.q = (
            rows.writeStream.format("memory").queryName(name).outputMode("append")
            .option("checkpointLocation", f"{folder}/cp").start()
        )

    def deliver(self, rows):
        self.spark.createDataFrame(rows, TICK_SCHEMA).coalesce(1).write.mode("append").parquet(self.landing)
        self.q.processAllAvailable()

    def rows(self):
        return {(r.ticker, r.timestamp // 1_000_000 - T0): (r.price_avg, r.price_max, r.price_min)
                for r in self.spark.table(self.name).collect()}

    def dropped(self):
        return sum(
            sum(op.numRowsDroppedByWatermark for op in p.stateOperators) for p in self.q.recentProgress
        )


def test_late_ticks_fixture(spark, tmp_path):
    s = Stream(spark, str(tmp_path), "late_fixture")
    try:
        seen = []
        for t, p in [(10, 10), (89.999, 20), (50, 30), (90, 40), (20, 100), (150, 50)]:
            s.deliver([("a", at(t), float(p))])
            seen.append(dict(s.rows()))
        assert seen[2] == {}
        assert seen[3] == {("a", 60): (20, 30, 10)}
        assert seen[4] == seen[3]
        assert seen[5] == {("a", 60): (20, 30, 10), ("a", 120): (40, 100, 10)}
        assert s.dropped() == 1
    finally:
        s.q.stop()


def random_deliveries():
    rnd = random.Random(7)
    found, now = [], 0
    for _ in range(5):
        now += rnd.randint(60, 400)
        batch = []
        for _ in range(15):
            lag = rnd.choice([0, 0, 5, 20, 45, 200, 600])
            batch.append((rnd.choice(["a", "b"]), at(max(0, now - lag) + rnd.random()), float(rnd.randint(1, 99))))
        found.append(batch)
    return found


def test_deliveries_drop_ticks_of_closed_windows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(deliveries, "TICKS_PER_FILE", 6)  # several files a delivery, and one delivery too small for them
    batches = random_deliveries() + [[("a", at(3000), 5.0)]]
    ticks = spark.createDataFrame([(*t, i) for i, b in enumerate(batches) for t in b], TICK_SCHEMA + ", delivery long")
    live = deliveries.delivered_windows(ticks, str(tmp_path), [H5])
    want, dropped, late, clock = {}, 0, 0, float("-inf")
    for b in batches:
        seconds = [(k, t.timestamp() - T0, p) for k, t, p in b]
        for k, t, p in seconds:
            ends = [(t // 60 + j) * 60 for j in range(1, 6)]
            gone = [e for e in ends if e <= clock - 30]
            dropped, late = dropped + len(gone), late + bool(gone)
            for e in ends:
                if e not in gone:
                    want.setdefault((k, e), []).append(p)
        clock = max(clock, *[t for _, t, _ in seconds])
    closed = {w: (max(p), min(p), len(p)) for w, p in want.items() if w[1] <= clock - 30}
    got = {(r.ticker, r.timestamp / 1_000_000 - T0): (r.price_max, r.price_min, r.ticks) for r in live.collect()}
    assert got == closed
    lost = deliveries.with_losses(live, ticks, [H5]).agg(F.sum("late_ticks"), F.sum("newly_late")).first()
    assert tuple(lost) == (dropped, late) and late > 0


def test_no_deliveries_no_windows(spark, tmp_path):
    none = spark.createDataFrame([], TICK_SCHEMA + ", delivery long")
    live = deliveries.delivered_windows(none, str(tmp_path))
    assert live.count() == 0 and deliveries.with_losses(live, none).count() == 0


def test_restart_resumes_without_loss_or_repeat(spark, tmp_path, data_dir):
    from tickfeatures.plans.jobs import live_specs
    from tickfeatures.streaming.live import LiveFeatureJob, frame_stream

    frames = spark.read.parquet(f"{data_dir}/sf0.001/feed_frames.parquet")
    lo, hi = frames.agg(F.min("received_at"), F.max("received_at")).first()
    cut = lo + (hi - lo) / 3
    root, landing = str(tmp_path / "job"), str(tmp_path / "landing")
    frames.where(F.col("received_at") < F.lit(cut)).write.parquet(landing)
    job = LiveFeatureJob(spark, root, "restart_test", live_specs())
    job.run_available(frame_stream(spark, landing))
    first = job.features().count()
    frames.where(F.col("received_at") >= F.lit(cut)).write.mode("append").parquet(landing)
    again = LiveFeatureJob(spark, root, "restart_test", live_specs())
    again.run_available(frame_stream(spark, landing))
    rows = again.features()
    assert rows.count() >= first
    assert rows.groupBy("fg_name", "ticker", "timestamp").count().where("count > 1").count() == 0
    again.run_available(frame_stream(spark, landing))
    assert again.features().count() == rows.count()
    assert job.quarantine().count() == job.quarantine().select("frame_id").distinct().count()


def test_stream_equals_batch_on_closed_windows(spark, data_dir, tmp_path):
    from tickfeatures.plans import events, streams

    base = f"{data_dir}/sf0.001"
    got = sorted(streams.events_stream_price_5_min(spark, base).collect())
    batch = events.events_price_5_min(spark, base)
    w = events.event_ticks(spark, base).agg(F.max(F.unix_micros("ts"))).first()[0]
    want = sorted(batch.where(F.col("timestamp") <= w - 30_000_000).collect())
    assert got == want
    assert len(got) < batch.count()


def test_text_frames_decode_like_parquet_frames(spark, tmp_path):
    from tickfeatures.operators import decode
    from tickfeatures.streaming.live import decoded_frames, text_frames

    # made-up feed lines: two ticks (one redelivered), a heartbeat and a broken line
    lines = [
        '{"type":"ticker","product_id":"ETH-USD","price":"2000.5","time":"2024-01-01T00:00:10.123456Z"}',
        '{"type":"ticker","product_id":"ETH-USD","price":"2000.5","time":"2024-01-01T00:00:10.123456Z"}',
        '{"type":"ticker","product_id":"BTC-USD","price":"40000","time":"2024-01-01T00:00:11Z"}',
        '{"type":"heartbeat"}',
        '{"type":"ticker","pri',
    ]
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "part-0.txt").write_text("\n".join(lines) + "\n")
    batch = text_frames(spark, str(folder), stream=False)
    assert decode.decode_ticks(batch).count() == 2
    assert [r.reason for r in decode.rejected_frames(batch).collect()] == ["malformed_json"]
    q = (
        decoded_frames(text_frames(spark, str(folder)))
        .writeStream.format("memory").queryName("text_frames").option("checkpointLocation", str(tmp_path / "cp"))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    got = {r.outcome for r in spark.table("text_frames").collect()}
    assert spark.table("text_frames").count() == 3 and got == {"tick", "reject"}



def test_dedupe_drops_copies_landed_in_other_files(spark, tmp_path):
    import os

    from tickfeatures.streaming.live import decoded_frames, text_frames

    # made-up feed lines: the first message is landed again in a second file five seconds later
    tick = '{"type":"ticker","product_id":"ETH-USD","price":"2000.5","time":"2024-01-01T00:00:10Z"}'
    other = '{"type":"ticker","product_id":"ETH-USD","price":"2001","time":"2024-01-01T00:00:12Z"}'
    folder = tmp_path / "landing"
    folder.mkdir()
    for i, (body, landed) in enumerate([([tick], T0 + 20), ([tick, other], T0 + 25)]):
        f = folder / f"part-{i}.txt"
        f.write_text("\n".join(body) + "\n")
        os.utime(f, (landed, landed))
    q = (
        decoded_frames(text_frames(spark, str(folder)))
        .writeStream.format("memory").queryName("dedupe").option("checkpointLocation", str(tmp_path / "cp"))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    assert sorted(r.price for r in spark.table("dedupe").collect()) == [2000.5, 2001.0]


def test_listed_products_alone_become_ticks(spark):
    from tickfeatures.streaming.live import decoded_frames

    # made-up frames: two products and a broken one
    tick = '{"type":"ticker","product_id":"%s","price":"1","time":"2024-01-01T00:00:10Z"}'
    rows = [(1, None, tick % "ETH-USD"), (2, None, tick % "BTC-USD"), (3, None, "{")]
    frames = spark.createDataFrame(rows, "frame_id bigint, received_at timestamp, value string")
    assert {r.frame_id for r in decoded_frames(frames, [" eth-usd"]).collect()} == {1, 3}
    assert {r.frame_id for r in decoded_frames(frames).collect()} == {1, 2, 3}


def test_check_reports_survive_a_restart(spark, tmp_path, data_dir, monkeypatch):
    from tickfeatures.plans.jobs import live_specs
    from tickfeatures.streaming.live import LiveFeatureJob, frame_stream

    frames = spark.read.parquet(f"{data_dir}/sf0.001/feed_frames.parquet")
    lo, hi = frames.agg(F.min("received_at"), F.max("received_at")).first()
    cut = lo + (hi - lo) / 2
    root, landing = str(tmp_path / "job"), str(tmp_path / "landing")
    frames.where(F.col("received_at") < F.lit(cut)).write.parquet(landing)
    LiveFeatureJob(spark, root, "reports_test", live_specs()).run_available(frame_stream(spark, landing))
    frames.where(F.col("received_at") >= F.lit(cut)).write.mode("append").parquet(landing)
    job = LiveFeatureJob(spark, root, "reports_test", live_specs())
    job.run_available(frame_stream(spark, landing))
    totals = {r.fg_name: r for r in job.check_totals().collect()}
    written = {r.fg_name: r["count"] for r in job.features().groupBy("fg_name").count().collect()}
    for name, n in written.items():
        assert totals[name].rows == n
        assert totals[name].violations + totals[name].null_values <= n
    monkeypatch.setattr(LiveFeatureJob, "reports_path", f"{root}/no_reports")
    assert {r.fg_name: r for r in job.check_totals().collect()} == totals


def test_continuous_job_records_checks(spark, tmp_path, data_dir):
    import time

    from tickfeatures.plans.jobs import live_specs
    from tickfeatures.streaming.live import LiveFeatureJob, frame_stream

    landing = str(tmp_path / "landing")
    spark.read.parquet(f"{data_dir}/sf0.001/feed_frames.parquet").write.parquet(landing)
    job = LiveFeatureJob(spark, str(tmp_path / "job"), "continuous_test", live_specs())
    queries = job.start(frame_stream(spark, landing), interval="1 second")

    def counts():
        totals = {r.fg_name: r.rows for r in job.check_totals().collect()}
        written = {r.fg_name: r["count"] for r in job.features().groupBy("fg_name").count().collect()}
        return totals, written

    try:
        for q in queries:
            q.processAllAvailable()
        deadline = time.time() + 60
        while True:
            job.flush_checks()
            totals, written = counts()
            if written and all(totals.get(n) == c for n, c in written.items()) or time.time() > deadline:
                break
            time.sleep(1)
    finally:
        job.stop(queries)
    assert written and all(totals[n] == c for n, c in written.items())


def test_stream_decode_ignores_landing_order_and_split_copies(spark, tmp_path, data_dir):
    from pyspark.sql import Window

    from tickfeatures.plans import feed
    from tickfeatures.streaming.live import LiveFeatureJob, frame_stream

    base = f"{data_dir}/sf0.001"
    frames = spark.read.parquet(f"{base}/feed_frames.parquet")
    lo, hi = frames.agg(F.min("received_at"), F.max("received_at")).first()
    third = (hi - lo) / 3
    copy_no = F.row_number().over(Window.partitionBy("frame_id").orderBy(F.lit(1)))
    ranked = frames.withColumn("_copy", copy_no)
    late, early = F.col("received_at") >= F.lit(lo + 2 * third), F.col("received_at") < F.lit(lo + third)
    deliveries = [
        ranked.where(late & (F.col("_copy") == 1)),
        ranked.where(early),
        ranked.where(~late & ~early),
        ranked.where(late & (F.col("_copy") > 1)),
    ]
    landing = str(tmp_path / "landing")
    job = LiveFeatureJob(spark, str(tmp_path / "job"), "order_test", [])
    for d in deliveries:
        d.drop("_copy").write.mode("append").parquet(landing)
        q = job.start_decode(frame_stream(spark, landing), {"availableNow": True})
        q.awaitTermination()
    got = sorted(job.ticks().select("frame_id", "ticker", "ts", "price").collect())
    want = sorted(feed.decode_ticks(spark, base).collect())
    assert got == want


def test_continuous_job_resumes_after_its_sink_log_was_cleaned(spark, tmp_path, data_dir):
    from tickfeatures.plans.jobs import live_specs
    from tickfeatures.streaming.live import LiveFeatureJob, frame_stream

    frames = spark.read.parquet(f"{data_dir}/sf0.001/feed_frames.parquet").cache()
    lo, hi = frames.agg(F.min("received_at"), F.max("received_at")).first()
    landing = str(tmp_path / "landing")
    log = tmp_path / "job" / "decoded" / "_spark_metadata"
    job = LiveFeatureJob(spark, str(tmp_path / "job"), "cleaned_log_test", live_specs()[:1])
    spark.conf.set("spark.sql.streaming.fileSink.log.compactInterval", "2")
    for k in range(2):
        part = (F.col("received_at") >= F.lit(lo + k * (hi - lo) / 8)) & (F.col("received_at") < F.lit(lo + (k + 1) * (hi - lo) / 8))
        frames.where(part).write.mode("append").parquet(landing)
        job.run_available(frame_stream(spark, landing))
    spark.conf.unset("spark.sql.streaming.fileSink.log.compactInterval")
    before = job.features().count()
    # Spark removes the entries before a compacted one after ten minutes.
    assert (log / "1.compact").exists()
    (log / "0").unlink()
    frames.where(F.col("received_at") >= F.lit(lo + (hi - lo) / 2)).write.mode("append").parquet(landing)
    resumed = LiveFeatureJob(spark, str(tmp_path / "job"), "cleaned_log_test", live_specs()[:1])
    queries = resumed.start(frame_stream(spark, landing), interval="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        resumed.stop(queries)
    assert resumed.features().count() > before


def test_state_partitions_follow_the_landed_input(spark, tmp_path, monkeypatch):
    from tickfeatures import session
    from tickfeatures.streaming.live import LiveFeatureJob, frame_stream

    spark.range(20_000).selectExpr("uuid() value").repartition(3).write.parquet(str(tmp_path / "landed"))
    size = session.stored_bytes(spark, str(tmp_path / "lande[d]"))
    assert size > 500_000
    monkeypatch.setattr(session, "LEAST_STATE_PARTITIONS", 2)
    monkeypatch.setattr(session, "STATE_PARTITION_BYTES", size // 5 + 1)
    assert session.state_partitions(spark, str(tmp_path / "landed")) == 5
    assert session.state_partitions(spark, str(tmp_path / "nothing")) == 2
    job = LiveFeatureJob(spark, str(tmp_path / "job"), "partitions_test", [], state_partitions=5)
    spark.createDataFrame([(1, None, None, "{")], "frame_id bigint, received_at timestamp, msg_key string, value string").write.parquet(
        str(tmp_path / "frames"))
    q = job.start_decode(frame_stream(spark, str(tmp_path / "frames")), {"availableNow": True})
    q.awaitTermination()
    assert q.lastProgress.stateOperators[0].numShufflePartitions == 5
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_clocks_of_tickers_are_apart_and_deliveries_do_not_matter(spark, tmp_path):
    from tickfeatures.plans.jobs import live_specs
    from tickfeatures.streaming.live import frame_stream
    from tickfeatures.streaming.per_ticker import PerTickerFeatureJob

    # made-up frames: two products, some late ticks, and one tick of the second dated a year ahead
    rnd = random.Random(9)
    frames = []
    for i in range(300):
        lag = rnd.choice([0, 0, 0, 20, 100, 500])
        product = rnd.choice(["AAA-USD", "BBB-USD"])
        frames.append((i, at(10 * i), product, 10 * i - lag, rnd.randrange(1, 99)))
    frames[100] = (100, at(1000), "BBB-USD", 365 * 86400, 5)

    def message(product, seconds, price):
        return f'{{"type":"ticker","product_id":"{product}","price":"{price}","time":"{at(seconds).strftime("%Y-%m-%dT%H:%M:%SZ")}"}}'

    rows = [(i, arrival, None, message(*tick)) for i, arrival, *tick in frames]
    results = []
    for name, cuts in (("whole", [0, 300]), ("parts", [0, 7, 101, 180, 300])):
        landing = str(tmp_path / name / "landing")
        for a, b in zip(cuts, cuts[1:]):
            spark.createDataFrame(rows[a:b], "frame_id bigint, received_at timestamp, msg_key string, value string").coalesce(1).write.mode(
                "append").parquet(landing)
            job = PerTickerFeatureJob(spark, str(tmp_path / name / "job"), f"per_ticker_{name}", live_specs(), state_partitions=2)
            job.run_available(frame_stream(spark, landing))
        results.append(sorted(job.window_counts().collect()))
        assert job.features().count() == sum(r.ticks > 0 for r in results[-1])
        assert job.late_ticks().count() == sum(r.late_ticks for r in results[-1])
    assert results[0] == results[1]
    # Every tick of the first product counts in time or late in each of its closed windows.
    last = max(seconds for _, _, product, seconds, _ in frames if product == "AAA-USD")
    five = {r.timestamp // 1_000_000 - T0: r for r in results[0] if r.ticker == "aaa-usd" and r.fg_name == H5.name}
    assert max(five) <= last - 30
    for end, r in five.items():
        assert r.ticks + r.late_ticks == sum(p == "AAA-USD" and end - 300 <= s < end for _, _, p, s, _ in frames)
    assert sum(r.ticks for r in five.values()) > 3 * sum(r.late_ticks for r in five.values()) > 0


def test_a_busy_ticker_is_spread_over_tasks_and_a_repeated_batch_writes_nothing(spark, tmp_path):
    from tickfeatures.plans.jobs import live_specs
    from tickfeatures.session import setting
    from tickfeatures.streaming.live import frame_stream
    from tickfeatures.streaming.per_ticker import PerTickerFeatureJob

    # made-up frames of one product: three arrive at a time, and many are late
    rnd = random.Random(4)
    ticks = [(i, i // 3 * 9, i // 3 * 9 - rnd.choice([0, 0, 40, 200, 900, 5000]), rnd.randrange(1, 99)) for i in range(1200)]
    rows = [
        (i, at(arrival), None, f'{{"type":"ticker","product_id":"AAA-USD","price":"{price}","time":"{at(s).strftime("%Y-%m-%dT%H:%M:%SZ")}"}}')
        for i, arrival, s, price in ticks
    ]
    schema = "frame_id bigint, received_at timestamp, msg_key string, value string"
    landing = str(tmp_path / "landing")

    def run():
        job = PerTickerFeatureJob(spark, str(tmp_path / "job"), "busy_ticker", live_specs(), state_partitions=4)
        # These few ticks are spread like many: joins shuffle, and each task's rows are in a file of their own.
        with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"), setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            job.run_available(frame_stream(spark, landing))
        return job, {(r.fg_name, r.timestamp // 1_000_000 - T0): r[3:] for r in job.window_counts().collect()}

    for part in (rows[:700], rows[700:]):
        spark.createDataFrame(rnd.sample(part, len(part)), schema).write.mode("append").parquet(landing)
        job, got = run()

    want, clock = {}, None
    for _, _, s, price in ticks:
        for h in LIVE_HORIZONS:
            slide, size = h.slide_minutes * 60, h.window_minutes * 60
            for end in range(s // slide * slide + slide, s + size + 1, slide):
                on_time, late = want.setdefault((h.name, end), ([], []))
                (late if clock is not None and end + 30 <= clock else on_time).append(price)
        clock = s if clock is None else max(clock, s)
    want = {k: v for k, v in want.items() if k[1] + 30 <= clock}
    assert {k: (r[1], r[2], r[3], r[4]) for k, r in got.items()} == {
        k: (max(v, default=None), min(v, default=None), len(v), len(late)) for k, (v, late) in want.items()
    }
    assert all(abs(got[k][0] - sum(v) / len(v)) < 1e-4 for k, (v, _) in want.items() if v)
    per_file = [r["count"] for r in job.late_ticks().groupBy(F.input_file_name()).count().collect()]
    assert max(per_file) < sum(per_file) / 3
    # The rows of each feature table lie together, so that its stream can pass over the others.
    tables = [pq.ParquetFile(f).read(["fg_name"])["fg_name"].to_pylist() for f in (tmp_path / "job" / "outcomes").glob("batch=*/kind=closed/*.parquet")]
    assert any(len(set(names)) > 1 for names in tables)
    assert all(names == sorted(names) for names in tables)

    # As if the job had stopped after the last outcomes were written, before they were noted as done.
    written = job.features().count()
    commits = tmp_path / "job" / "checkpoints" / "windows" / "commits"
    for name in ("1", ".1.crc"):
        (commits / name).unlink()
    job, again = run()
    assert again == got and job.features().count() == written == sum(r[3] > 0 for r in got.values())

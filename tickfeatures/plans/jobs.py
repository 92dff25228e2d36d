"""Batch jobs that write tables: setup, decoding, live features and backfill.

Each job writes under a new folder of the session's checkpoint root and
returns what it wrote, read back from the tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfeatures.config import LIVE_VERSION, LIVE_CHECK, LIVE_HORIZONS, SUBSCRIBED_KEY, Horizon
from tickfeatures.functions.columns import event_day
from tickfeatures.operators import decode, store, validation, windows
from tickfeatures.plans import job
from tickfeatures.plans.backfill import BACKFILL_TICKS_SQL, archive_ticks
from tickfeatures.plans.feed import DECODE_TICKS_SQL, feed_ticks, frames
from tickfeatures.plans.horizons import ALL_HORIZONS_SQL, three_horizons_sql
from tickfeatures.plans.store import STORE_HISTORY_COMPACTION_SQL
from tickfeatures.session import files_in, job_folder, materialize, run_folder, stored_version
from tickfeatures.sources.feature_store import FeatureStore, FeatureTableSpec
from tickfeatures.sources.tables import read_table, table_path

SETUP_COLUMNS = (
    "fg_name", "fg_version", "columns", "primary_key", "event_time", "online_enabled", "window_minutes",
    "slide_minutes", "expect_column", "expect_min", "expect_max",
)

# Declared feature tables as the setup reports them.
FEATURE_TABLE_SETUP_SQL = """
SELECT fg_name, fg_version, ['ticker', 'timestamp', 'price_avg', 'price_max', 'price_min'] AS columns,
       primary_key, event_time, online_enabled, window_minutes, slide_minutes, expect_column, expect_min, expect_max
FROM feature_specs
"""



# Tick table of a decode run: valid ticks with the arrival time of their frame.
FRAME_DECODE_JOB_SQL = f"""
SELECT t.*, f.received_at FROM ({DECODE_TICKS_SQL}) t
JOIN (SELECT DISTINCT frame_id, received_at FROM feed_frames) f USING (frame_id)
"""

# Three horizons over ETH-USD ticks only, all keyed eth-usd.
ETH_USD_FEATURES_SQL = three_horizons_sql(
    f"SELECT 'eth-usd' AS ticker, ts, price FROM ({DECODE_TICKS_SQL}) d WHERE ticker = 'eth-usd'"
)


# Stored history with freshly computed version 6 rows replacing their keys.
MERGE_NEW_FEATURES_SQL = f"""
WITH h AS ({STORE_HISTORY_COMPACTION_SQL}),
n AS (SELECT fg_name, 6 AS fg_version, ticker, "timestamp", price_avg, price_max, price_min FROM ({ALL_HORIZONS_SQL}) a)
SELECT fg_name, fg_version, ticker, "timestamp", price_avg, price_max, price_min, 'new' AS source FROM n
UNION ALL
SELECT h.fg_name, h.fg_version, h.ticker, h."timestamp", h.price_avg, h.price_max, h.price_min, 'stored'
FROM h ANTI JOIN n USING (fg_name, fg_version, ticker, "timestamp")
"""

# Range check of the computed rows against each name's version 6 declaration.
VALIDATE_RANGE_SQL = f"""
WITH a AS ({ALL_HORIZONS_SQL}),
s AS (SELECT fg_name, expect_column, expect_min, expect_max FROM feature_specs WHERE fg_version = 6),
j AS (
  SELECT a.fg_name,
         CASE s.expect_column WHEN 'price_avg' THEN CAST(a.price_avg AS DOUBLE)
              WHEN 'price_max' THEN CAST(a.price_max AS DOUBLE) WHEN 'price_min' THEN CAST(a.price_min AS DOUBLE) END AS v,
         s.expect_min, s.expect_max
  FROM a LEFT JOIN s USING (fg_name)
)
SELECT fg_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS null_values,
       count(*) FILTER (WHERE v IS NOT NULL AND ((expect_min IS NOT NULL AND v < expect_min)
                                              OR (expect_max IS NOT NULL AND v > expect_max))) AS violations,
       count(*) FILTER (WHERE v IS NOT NULL AND ((expect_min IS NOT NULL AND v < expect_min)
                                              OR (expect_max IS NOT NULL AND v > expect_max))) = 0 AS success
FROM j GROUP BY fg_name
"""


def new_store(spark: SparkSession, job_name: str) -> FeatureStore:
    """A feature store in a fresh folder with its own catalog database."""
    folder = run_folder(spark, job_name)
    return FeatureStore(spark, folder, database=f"fs_{job_name}_{uuid.uuid4().hex[:8]}")


def kept_store(spark: SparkSession, job_name: str, base_dir: str) -> FeatureStore:
    """The feature store of a job over one folder of tables; a later run finds what an earlier one made."""
    folder = job_folder(spark, job_name, base_dir)
    return FeatureStore(spark, folder, database="fs_" + folder.rsplit("/", 1)[1].replace("-", "_"))


def spec_rows(specs: DataFrame) -> list[FeatureTableSpec]:
    """Declarations from a spec table, one per feature table to create."""
    return [FeatureTableSpec.from_row(r) for r in specs.toLocalIterator()]


def live_specs() -> list[FeatureTableSpec]:
    """Declarations of the current live tables."""
    return [
        FeatureTableSpec(h.name, h.version, h.window_minutes, h.slide_minutes, check=LIVE_CHECK)
        for h in LIVE_HORIZONS
    ]


def describe_tables(fs: FeatureStore, specs: list[FeatureTableSpec]) -> DataFrame:
    """One row per declared table, read back from the catalog."""
    rows = []
    for s in specs:
        got = fs.spec(s.name, s.version)
        rows.append((
            got.name, got.version, fs.columns(s.name, s.version), list(got.primary_key), got.event_time,
            got.online_enabled, got.window_minutes, got.slide_minutes, got.check.column,
            None if got.check.min_value is None else float(got.check.min_value),
            None if got.check.max_value is None else float(got.check.max_value),
        ))
    schema = (
        "fg_name string, fg_version int, columns array<string>, primary_key array<string>, event_time string, "
        "online_enabled boolean, window_minutes int, slide_minutes int, expect_column string, "
        "expect_min double, expect_max double"
    )
    return fs.spark.createDataFrame(rows, schema)


@job
def feature_table_setup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declare one feature table per spec row; a second run creates nothing."""
    specs = spec_rows(read_table(spark, base_dir, "feature_specs"))
    fs = kept_store(spark, "feature_table_setup", base_dir)
    fs.create_all(specs)
    return describe_tables(fs, specs)


DECODED_SCHEMA = (
    "frame_id bigint, ticker string, ts timestamp, price float, received_at timestamp, reason string, value string, "
    "outcome string"
)


def write_decoded(frame_rows: DataFrame, folder: str) -> DataFrame:
    """Decode all frames in one pass into a tick table and a quarantine table.

    Both outcomes are written by a single job, partitioned by outcome, so the
    JSON text is parsed once.  Returns the rows of both, read back.
    """
    c = decode.classify_frames(frame_rows.select("frame_id", "received_at", "value"))
    kept = c.where(F.col("outcome") != "skip").select(
        "frame_id", "outcome", "ticker", "ts", "price", "received_at", "reason",
        F.when(F.col("outcome") == "reject", F.col("value")).alias("value"),
    ).distinct()
    kept.write.mode("overwrite").partitionBy("outcome").parquet(folder)
    return frame_rows.sparkSession.read.schema(DECODED_SCHEMA).parquet(folder)


@job
def frame_decode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode every landed frame into a tick table and a quarantine table."""
    folder = run_folder(spark, "frame_decode_job")
    decoded = write_decoded(frames(spark, base_dir), folder)
    return decoded.where("outcome = 'tick'").select("frame_id", "ticker", "ts", "price", "received_at")


@job
def quarantine_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine table of a decode run: ``frame_id, reason, value``."""
    folder = run_folder(spark, "frame_decode_job")
    return write_decoded(frames(spark, base_dir), folder).where("outcome = 'reject'").select("frame_id", "reason", "value")


def write_horizons(
    fs: FeatureStore,
    features: DataFrame,
    specs: list[FeatureTableSpec] | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write each table's rows (tagged ``fg_name``) and report its range check.

    ``specs`` declares the tables (default: the live version 6 tables); each
    is created if absent.  Every row is written whatever the check finds.  The
    counts are taken while the rows are written, so each insert is reported
    with its own rows; the report is kept in the store's
    ``validation_reports`` table.  Returns all reports.
    """
    specs = specs or live_specs()
    fs.create_all(specs)
    staged = materialize(features)
    reports = []
    for s in specs:
        seen = Observation(f"{s.name}_{uuid.uuid4().hex[:8]}")
        rows = validation.counted(staged.where(F.col("fg_name") == s.name), seen, fs.spec(s.name, s.version).check)
        fs.write(rows, s.name, s.version, overwrite=overwrite)
        found = {"rows": 0, "null_values": 0, "violations": 0} | seen.get
        reports.append((s.name, s.version, found["rows"], found["null_values"], found["violations"], not found["violations"]))
    path = f"{fs.root}/validation_reports"
    schema = "fg_name string, fg_version int, rows bigint, null_values bigint, violations bigint, success boolean"
    fs.spark.createDataFrame(reports, schema).write.mode("overwrite" if overwrite else "append").parquet(path)
    return fs.spark.read.parquet(path)


def read_horizons(fs: FeatureStore, horizons: tuple[Horizon, ...] = LIVE_HORIZONS) -> DataFrame:
    parts = [fs.history(h.name, h.version) for h in horizons]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@job
def eth_usd_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The single-product job as a batch: ETH-USD only, key eth-usd, three horizons to version 6."""
    ticks = decode.select_products(decode.decode_ticks(frames(spark, base_dir)), ["ETH-USD"])
    ticks = ticks.withColumn("ticker", F.lit(SUBSCRIBED_KEY))
    fs = new_store(spark, "eth_usd_features")
    write_horizons(fs, windows.horizon_features(ticks))
    return read_horizons(fs).select(
        "fg_name", "fg_version", "ticker", "timestamp", "price_avg", "price_max", "price_min"
    )


def write_backfill(fs: FeatureStore, ticks: DataFrame) -> DataFrame:
    """Replace the backfill tables of ``fs`` with the horizons of ``ticks``; a rerun adds no rows.

    The backfill store is kept apart from the live tables, so a backfill
    never mixes with rows the live job wrote.  Returns the range reports.
    """
    return write_horizons(fs, windows.horizon_features(ticks), overwrite=True)


@job
def backfill_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill the three horizons from the archive into a separate store, replacing any earlier run."""
    fs = kept_store(spark, "backfill_features", base_dir)
    write_backfill(fs, archive_ticks(spark, base_dir))
    return read_horizons(fs).select(
        "fg_name", "fg_version", "ticker", "timestamp", "price_avg", "price_max", "price_min"
    )


# Where the archived history ends and the live feed begins.
LIVE_START = datetime(2024, 3, 4, tzinfo=timezone.utc)

# Three horizons over archived ticks before the switch and live ticks from it on, with the ticks of each source.
FULL_HISTORY_BUILD_SQL = f"""
WITH t AS (
  SELECT ticker, epoch_us(ts) AS us, price, 1 AS archived FROM ({BACKFILL_TICKS_SQL}) b
  WHERE ts < TIMESTAMPTZ '2024-03-04 00:00:00+00'
  UNION ALL
  SELECT ticker, epoch_us(ts), price, 0 FROM ({DECODE_TICKS_SQL}) d WHERE ts >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
), h AS (
  SELECT * FROM (VALUES ('eth_usd_price_5_min', 5, 1), ('eth_usd_price_10_min', 10, 5), ('eth_usd_price_60_min', 60, 10))
  v(fg_name, size_m, slide_m)
), a AS (
  SELECT h.fg_name, t.*, (t.us // (slide_m * 60000000::BIGINT) + g.k) * (slide_m * 60000000::BIGINT) AS "timestamp"
  FROM t CROSS JOIN h CROSS JOIN LATERAL generate_series(1, h.size_m // h.slide_m) AS g(k)
)
SELECT fg_name, 6 AS fg_version, ticker, "timestamp", CAST(avg(price) AS FLOAT) AS price_avg, max(price) AS price_max,
       min(price) AS price_min, sum(archived)::BIGINT AS archive_ticks, sum(1 - archived)::BIGINT AS live_ticks
FROM a GROUP BY fg_name, ticker, "timestamp"
"""


@job
def full_history_build(spark: SparkSession, base_dir: str, live_start: datetime = LIVE_START) -> DataFrame:
    """One unbroken feature history: archived ticks before ``live_start`` (a whole minute), live ticks from it on.

    Each horizon is written to its own table, apart from the live ones; a
    rerun replaces them, and each write is range-checked.
    """
    switch = F.lit(live_start)
    archived = archive_ticks(spark, base_dir).where(F.col("ts") < switch).select("ticker", "ts", "price")
    live = feed_ticks(spark, base_dir).where(F.col("ts") >= switch).select("ticker", "ts", "price")
    before = F.col("minute_start") < F.unix_micros(switch)
    features = materialize(windows.horizon_features(
        archived.unionByName(live), counts={"archive_ticks": before, "live_ticks": ~before}
    ))
    fs = kept_store(spark, "full_history_build", base_dir)
    write_horizons(fs, features, overwrite=True)
    return features.select(
        "fg_name", F.lit(LIVE_VERSION).alias("fg_version"), "ticker", "timestamp", "price_avg", "price_max", "price_min",
        "archive_ticks", "live_ticks",
    )


def write_days(rows: DataFrame, path: str, replaced: Iterable[date] | None = None) -> None:
    """Write feature rows into a table with a folder for each day: the whole table, or the days ``replaced``.

    Replaced days that have no row any more get one without values, which readers skip by its null ``source``.
    """
    dated = rows.withColumn("day", event_day("timestamp"))
    marks = rows.sparkSession.createDataFrame([(d,) for d in replaced or ()], "day date")
    mode = "static" if replaced is None else "dynamic"
    (
        dated.unionByName(marks, allowMissingColumns=True).repartitionByRange("day", "fg_name", "ticker")
        .write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("day").parquet(path)
    )


@job
def merge_new_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert freshly computed version 6 rows into the stored history; rerunning changes nothing.

    The first run writes the whole history.  Later ones rewrite only the days that have new rows, or had some before,
    until the stored rows themselves change.
    """
    from tickfeatures.plans.store import new_live_rows, store_rows

    stored, fresh = store_rows(spark, base_dir), materialize(new_live_rows(spark, base_dir))
    version = stored_version(spark, table_path(base_dir, "store_rows"))
    path = f"{job_folder(spark, 'merge_new_features', base_dir)}/history-{version}"
    schema = T.StructType([*store.merge_features(stored, fresh).schema, T.StructField("day", T.DateType())])
    touched = None
    if "_SUCCESS" in files_in(spark, path):
        before = spark.read.schema(schema).parquet(path).where("source = 'new'").select("day")
        touched = [r.day for r in fresh.select(event_day("timestamp").alias("day")).union(before).distinct().collect()]
        stored = stored.where(event_day("timestamp").isin(touched))
    write_days(store.merge_features(stored, fresh), path, touched)
    return spark.read.schema(schema).parquet(path).where("source is not null").drop("day")


def live_version_specs(specs: DataFrame, version: int = LIVE_VERSION) -> list[FeatureTableSpec]:
    """Declarations of ``version`` for the live horizon tables, from a spec table."""
    names = [h.name for h in LIVE_HORIZONS]
    declared = {s.name: s for s in spec_rows(specs.where(F.col("fg_version") == version))}
    return [declared.get(n) or d for n, d in zip(names, live_specs())]


@job
def validate_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range check of every computed feature row against its version 6 declaration.

    All rows are written to the version 6 tables whatever the outcome, and
    the report is kept beside them; the report is returned.
    """
    from tickfeatures.plans.horizons import all_horizons

    specs = live_version_specs(read_table(spark, base_dir, "feature_specs"))
    fs = new_store(spark, "validate_range")
    reports = write_horizons(fs, all_horizons(spark, base_dir), specs)
    return reports.select("fg_name", "rows", "null_values", "violations", "success")

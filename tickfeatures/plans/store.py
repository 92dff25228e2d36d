"""Jobs over the rows already committed to the feature store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfeatures.config import LIVE_VERSION
from tickfeatures.functions.columns import normalise_ticker
from tickfeatures.operators import store, validation
from tickfeatures.plans import job
from tickfeatures.session import kept_table
from tickfeatures.sources.tables import read_table

# Current row per store key (latest commit, then commit id, then values, nulls lowest).
STORE_HISTORY_COMPACTION_SQL = """
SELECT fg_name, fg_version, ticker, "timestamp", price_avg, price_max, price_min, committed_at
FROM store_rows
QUALIFY row_number() OVER (
  PARTITION BY fg_name, fg_version, ticker, "timestamp"
  ORDER BY committed_at DESC, commit_id DESC, price_avg DESC NULLS LAST, price_max DESC NULLS LAST,
           price_min DESC NULLS LAST) = 1
"""

# Values of each key with the time from their first write to the next different one.
STORE_TIME_TRAVEL_SQL = """
WITH w AS (
  SELECT fg_name, fg_version, ticker, "timestamp", committed_at, struct_pack(price_avg, price_max, price_min) AS v
  FROM store_rows
  QUALIFY row_number() OVER (
    PARTITION BY fg_name, fg_version, ticker, "timestamp", committed_at
    ORDER BY commit_id DESC, price_avg DESC NULLS LAST, price_max DESC NULLS LAST, price_min DESC NULLS LAST) = 1
), c AS (
  SELECT * FROM w
  QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY fg_name, fg_version, ticker, "timestamp" ORDER BY committed_at)
)
SELECT fg_name, fg_version, ticker, "timestamp", v.price_avg, v.price_max, v.price_min, committed_at AS valid_from,
       lead(committed_at) OVER (PARTITION BY fg_name, fg_version, ticker, "timestamp" ORDER BY committed_at) AS valid_to
FROM c
"""

# Row with the greatest event time per table version and ticker.
ONLINE_VIEW_SQL = f"""
SELECT * FROM ({STORE_HISTORY_COMPACTION_SQL}) h
QUALIFY row_number() OVER (PARTITION BY fg_name, fg_version, ticker ORDER BY "timestamp" DESC) = 1
"""

# Keys with at least two distinct value triples.
CONFLICTING_REWRITES_SQL = """
SELECT fg_name, fg_version, ticker, "timestamp", count(*) AS writes,
       count(DISTINCT struct_pack(price_avg, price_max, price_min)) AS versions
FROM store_rows GROUP BY ALL HAVING versions >= 2
"""

# Distinct tickers, newest event time and worst first-write lag per table version.
STORE_FRESHNESS_SQL = """
WITH k AS (
  SELECT fg_name, fg_version, ticker, "timestamp", min(committed_at) AS first_commit
  FROM store_rows GROUP BY ALL
)
SELECT fg_name, fg_version, count(DISTINCT ticker) AS tickers, max("timestamp") AS max_timestamp,
       max(epoch_us(first_commit) - "timestamp") AS max_commit_delay_us
FROM k GROUP BY ALL
"""

# Stored rows with a null value or an average outside [min, max].
STORE_CONSISTENCY_VIOLATIONS_SQL = """
SELECT commit_id, fg_name, fg_version, ticker, "timestamp", price_avg, price_max, price_min,
  CASE WHEN price_avg IS NULL OR price_max IS NULL OR price_min IS NULL THEN 'null_values'
       ELSE 'out_of_order' END AS problem
FROM store_rows
WHERE price_avg IS NULL OR price_max IS NULL OR price_min IS NULL
   OR isnan(price_avg) OR isnan(price_max) OR isnan(price_min)
   OR NOT (price_min <= price_avg AND price_avg <= price_max)
"""

# Each request answered with the best row committed at or before it.
ONLINE_LOOKUP_SQL = """
WITH r AS (
  SELECT request_id, lower(trim(ticker)) AS ticker, fg_name, fg_version, requested_at FROM lookup_requests
), c AS (
  SELECT r.request_id, s."timestamp", s.price_avg, s.price_max, s.price_min
  FROM r JOIN store_rows s
    ON s.fg_name = r.fg_name AND s.fg_version = r.fg_version AND s.ticker = r.ticker
   AND s.committed_at <= r.requested_at
  QUALIFY row_number() OVER (
    PARTITION BY r.request_id
    ORDER BY s."timestamp" DESC, s.committed_at DESC, s.commit_id DESC, s.price_avg DESC NULLS LAST,
             s.price_max DESC NULLS LAST, s.price_min DESC NULLS LAST) = 1
)
SELECT r.request_id, r.ticker, r.fg_name, r.fg_version, c.request_id IS NOT NULL AS found,
       c."timestamp", c.price_avg, c.price_max, c.price_min
FROM r LEFT JOIN c USING (request_id)
"""

_SPEC_CHECK = """
CASE s.expect_column WHEN 'price_avg' THEN CAST(x.price_avg AS DOUBLE)
  WHEN 'price_max' THEN CAST(x.price_max AS DOUBLE) WHEN 'price_min' THEN CAST(x.price_min AS DOUBLE) END
"""


def _store_check_sql(group: str) -> str:
    return f"""
WITH j AS (
  SELECT x.*, s.fg_name IS NOT NULL AS has_spec, {_SPEC_CHECK} AS v, s.expect_min, s.expect_max
  FROM store_rows x LEFT JOIN feature_specs s USING (fg_name, fg_version)
), a AS (
  SELECT {group}, count(*) AS rows, count(v) AS checked,
    count(*) FILTER (WHERE v IS NOT NULL AND ((expect_min IS NOT NULL AND v < expect_min)
                                           OR (expect_max IS NOT NULL AND v > expect_max))) AS violations,
    bool_or(has_spec) AS has_spec
  FROM j GROUP BY ALL
)
SELECT {group}, rows, CASE WHEN has_spec THEN checked END AS checked,
       CASE WHEN has_spec THEN violations END AS violations,
       CASE WHEN has_spec THEN violations = 0 END AS success
FROM a
"""


# Stored rows of each table version checked against its declared range.
VALIDATE_STORE_BY_SPEC_SQL = _store_check_sql("fg_name, fg_version")

# The same check per write batch.
VALIDATION_PER_COMMIT_SQL = _store_check_sql("commit_id, fg_name, fg_version")


@job
def store_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows committed to the feature store."""
    return read_table(spark, base_dir, "store_rows")


@job
def store_history_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the history table with one row per key, keeping the last committed write."""
    return kept_table(store.compact_history(store_rows(spark, base_dir)), "store_history_compaction", base_dir)


@job
def store_time_travel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the table of periods, from which the feature tables can be read as they stood at any past moment."""
    return kept_table(store.value_periods(store_rows(spark, base_dir)), "store_time_travel", base_dir)


@job
def online_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the online table: the current feature row per ticker of each stored table version."""
    return kept_table(store.online_view_of_rows(store_rows(spark, base_dir)), "online_view", base_dir)


@job
def conflicting_rewrites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys written more than once with differing values."""
    return store.conflicting_rewrites(store_rows(spark, base_dir))


@job
def store_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How current each stored table version is and how late writes land."""
    return store.store_freshness(store_rows(spark, base_dir))


@job
def store_consistency_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows with null values or an average outside the min-max range."""
    return store.consistency_violations(store_rows(spark, base_dir))


@job
def online_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each online read request answered as of its request time."""
    requests = read_table(spark, base_dir, "lookup_requests").withColumn("ticker", normalise_ticker("ticker"))
    return store.as_of_lookup(requests, store_rows(spark, base_dir)).select(*store.ANSWER_COLUMNS)


@job
def validate_store_by_spec(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows of each table version checked against its declared range."""
    specs = read_table(spark, base_dir, "feature_specs")
    return validation.report_by_spec(store_rows(spark, base_dir), specs)


@job
def validation_per_commit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The range check result of each write batch."""
    specs = read_table(spark, base_dir, "feature_specs")
    return validation.report_by_spec(store_rows(spark, base_dir), specs, ["commit_id", "fg_name", "fg_version"])


@job
def new_live_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Freshly computed live-version rows of the three horizons."""
    from tickfeatures.plans.horizons import all_horizons

    return all_horizons(spark, base_dir).withColumn("fg_version", F.lit(LIVE_VERSION))

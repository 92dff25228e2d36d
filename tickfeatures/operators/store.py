"""Upkeep of stored feature rows: compaction, online view, lookups, merges.

A stored row belongs to the key ``(fg_name, fg_version, ticker, timestamp)``.
When a key was written more than once, the current row is the one with the
latest ``committed_at``, then the greatest ``commit_id``; rows still tied are
settled by the greatest ``(price_avg, price_max, price_min)``, nulls lowest.
All "pick one row per group" steps below are ``max`` over a struct whose
leading fields are the ordering: Spark compares structs field by field with
nulls lowest, and the aggregation is partially applied before the shuffle, so
a hot key never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfeatures.operators.joins import small_side
from tickfeatures.session import materialize

STORE_KEY = ("fg_name", "fg_version", "ticker", "timestamp")
VALUES = ("price_avg", "price_max", "price_min")
WRITE_ORDER = ("committed_at", "commit_id")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("timestamp",)) -> DataFrame:
    """One row per ``keys``: the greatest by ``order``, then by the other columns."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best").getField(c).alias(c) for c in (*order, *rest)])


def compact_history(store_rows: DataFrame) -> DataFrame:
    """The current row of each store key, with its ``committed_at``."""
    best = F.max(F.struct(*WRITE_ORDER, *VALUES)).alias("_b")
    return store_rows.groupBy(*STORE_KEY).agg(best).select(
        *STORE_KEY, *[F.col("_b").getField(c).alias(c) for c in VALUES], F.col("_b.committed_at").alias("committed_at")
    )


def value_periods(store_rows: DataFrame) -> DataFrame:
    """The period in which each stored value was current: the store's key, the values, ``valid_from`` and ``valid_to``.

    A write that repeats the values before it (null equals null, NaN equals NaN) goes on with their period.  The last
    period of a key has no end.  The tables as of an instant are the rows with ``valid_from`` up to it and ``valid_to``
    null or later.
    """
    best = F.max(F.struct("commit_id", *VALUES)).alias("_b")
    writes = store_rows.groupBy(*STORE_KEY, "committed_at").agg(best)
    in_order = Window.partitionBy(*STORE_KEY).orderBy("committed_at")
    values = F.struct(*[F.col("_b").getField(c).alias(c) for c in VALUES])
    return (
        writes.select(*STORE_KEY, F.col("committed_at").alias("valid_from"), values.alias("_now"), F.lag(values).over(in_order).alias("_before"))
        .where(~F.col("_now").eqNullSafe(F.col("_before")))
        .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*STORE_KEY).orderBy("valid_from")))
        .select(*STORE_KEY, "_now.*", "valid_from", "valid_to")
    )


def online_view(history: DataFrame) -> DataFrame:
    """Per table version and ticker, the row with the greatest event time.

    ``history`` is compacted (one row per key, with ``committed_at``).
    """
    cols = ["timestamp", *VALUES, "committed_at"]
    best = F.max(F.struct(*cols)).alias("_b")
    keys = ["fg_name", "fg_version", "ticker"]
    return history.groupBy(*keys).agg(best).select(*keys, *[F.col("_b").getField(c).alias(c) for c in cols])


def online_view_of_rows(store_rows: DataFrame) -> DataFrame:
    """The online view straight from raw store rows, in one aggregation.

    The greatest ``(timestamp, committed_at, commit_id, values)`` of a
    ticker is the current write of its newest key, so compaction and the
    latest-row choice share one shuffle.
    """
    keys = ["fg_name", "fg_version", "ticker"]
    best = F.max(F.struct("timestamp", *WRITE_ORDER, *VALUES)).alias("_b")
    return store_rows.groupBy(*keys).agg(best).select(
        *keys, F.col("_b.timestamp").alias("timestamp"), *[F.col("_b").getField(c).alias(c) for c in VALUES],
        F.col("_b.committed_at").alias("committed_at"),
    )


def conflicting_rewrites(store_rows: DataFrame) -> DataFrame:
    """Keys written with at least two distinct value triples (null equals null)."""
    triple = F.struct(*VALUES)
    return (
        store_rows.groupBy(*STORE_KEY)
        .agg(F.count("*").alias("writes"), F.count_distinct(triple).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def store_freshness(store_rows: DataFrame) -> DataFrame:
    """Per table version: distinct tickers, newest event time, worst write lag.

    The lag is ``committed_at - timestamp`` of each key's first write.
    """
    first = store_rows.groupBy(*STORE_KEY).agg(F.min("committed_at").alias("first_commit"))
    return first.groupBy("fg_name", "fg_version").agg(
        F.count_distinct("ticker").alias("tickers"),
        F.max("timestamp").alias("max_timestamp"),
        F.max(F.unix_micros("first_commit") - F.col("timestamp")).alias("max_commit_delay_us"),
    )


def consistency_violations(store_rows: DataFrame) -> DataFrame:
    """Stored rows with a null value, or whose average lies outside [min, max].

    A NaN anywhere fails the ordering law, as in IEEE arithmetic.
    """
    a, hi, lo = (F.col(c) for c in VALUES)
    any_null = a.isNull() | hi.isNull() | lo.isNull()
    any_nan = F.isnan(a) | F.isnan(hi) | F.isnan(lo)
    ordered = (lo <= a) & (a <= hi)
    problem = F.when(any_null, "null_values").when(any_nan | ~ordered, "out_of_order")
    return store_rows.select(
        "commit_id", "fg_name", "fg_version", "ticker", "timestamp", *VALUES, problem.alias("problem")
    ).where(F.col("problem").isNotNull())


def merge_features(store_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert ``new_rows`` into the compacted history of ``store_rows``.

    Both inputs carry the store key and the three values.  A new row replaces
    every stored row of its key; other keys keep their current stored row.
    Compaction and upsert happen in one aggregation, so the history is
    shuffled once.  Returns the key, values and ``source`` (new or stored).
    """
    stored = store_rows.select(
        *STORE_KEY, F.lit(0).alias("_new"), *WRITE_ORDER, *VALUES
    )
    fresh = new_rows.select(
        *STORE_KEY, F.lit(1).alias("_new"),
        F.lit(None).cast("timestamp").alias("committed_at"), F.lit(None).cast("long").alias("commit_id"), *VALUES,
    )
    best = F.max(F.struct("_new", *WRITE_ORDER, *VALUES)).alias("_b")
    return stored.unionByName(fresh).groupBy(*STORE_KEY).agg(best).select(
        *STORE_KEY,
        *[F.col("_b").getField(c).alias(c) for c in VALUES],
        F.when(F.col("_b._new") == 1, "new").otherwise("stored").alias("source"),
    )


ANSWER_COLUMNS = ("request_id", "ticker", "fg_name", "fg_version", "found", "timestamp", *VALUES)

# Most requests of one key and time bucket ordered together in one task.
MAX_REQUESTS_PER_TASK = 1_000_000


def as_of_lookup(
    requests: DataFrame,
    store_rows: DataFrame,
    bucket: str = "hour",
    max_requests_per_task: int = MAX_REQUESTS_PER_TASK,
) -> DataFrame:
    """Answer each request with the row the online table held at request time.

    ``requests`` has ``request_id, ticker, fg_name, fg_version, requested_at``
    (ticker already normalised); ``store_rows`` the raw committed rows.  The
    answer is, among rows of the same table version and ticker committed at
    or before ``requested_at``, the greatest by (timestamp, committed_at,
    commit_id, values).  Returns :data:`ANSWER_COLUMNS` with the instants
    ``requested_at`` and ``committed_at``.

    This is an as-of join computed as a running maximum: requests and store
    rows are ordered together by time within each key and time bucket, and
    the best row of all earlier buckets of the key is carried in from a small
    per-bucket table.  A hot key is thus split over its buckets.  A bucket
    with more than ``max_requests_per_task`` requests is split further: its
    requests are spread over several sub-partitions, each of which receives
    a copy of the bucket's store rows (few: one per window and rewrite), so
    no task orders more than that many requests and no request is paired
    with more than its own answer.
    """
    keys = ["fg_name", "fg_version", "ticker"]
    rank = F.struct("timestamp", "committed_at", "commit_id", *VALUES)
    s = store_rows.select(
        *keys, F.col("committed_at").alias("_t"), F.lit(0).alias("_kind"),
        F.lit(None).cast("long").alias("request_id"), rank.alias("_row"),
    )
    row_type = s.schema["_row"].dataType
    q = requests.where(F.col("ticker").isNotNull()).select(
        *keys, F.col("requested_at").alias("_t"), F.lit(1).alias("_kind"), "request_id",
        F.lit(None).cast(row_type).alias("_row"),
    )
    events = s.unionByName(q).withColumn("_bucket", F.date_trunc(bucket, "_t"))
    per_bucket = events.groupBy(*keys, "_bucket").agg(
        F.max("_row").alias("_bmax"), F.count_if(F.col("_kind") == 1).alias("_n")
    )
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per key and bucket: what earlier buckets hold, and over how many tasks the requests are spread.
    buckets = materialize(per_bucket.select(
        *keys, "_bucket", F.max("_bmax").over(earlier).alias("_carry"),
        F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(max_requests_per_task)).cast("int")).alias("_salts"),
    ))
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    spread = F.when(F.col("_kind") == 0, F.sequence(F.lit(0), salts - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("request_id"), salts).cast("int"))
    )
    salted = (
        events.join(small_side(buckets), [*keys, "_bucket"], "left")
        .withColumn("_salt", F.explode(spread))
        .repartition(*keys, "_bucket", "_salt")
    )
    running = (
        Window.partitionBy(*keys, "_bucket", "_salt").orderBy("_t", "_kind")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within = salted.withColumn("_run", F.max("_row").over(running)).where(F.col("_kind") == 1)
    answered = within.withColumn("_ans", F.greatest("_run", "_carry"))
    unkeyed = requests.where(F.col("ticker").isNull()).withColumns({"_ans": F.lit(None).cast(row_type), "_t": F.col("requested_at")})
    cols = ["request_id", "ticker", "fg_name", "fg_version", "_t", "_ans"]
    return answered.select(*cols).unionByName(unkeyed.select(*cols)).select(
        "request_id", "ticker", "fg_name", "fg_version",
        F.col("_ans").isNotNull().alias("found"),
        F.col("_ans.timestamp").alias("timestamp"),
        *[F.col("_ans").getField(c).alias(c) for c in VALUES],
        F.col("_t").alias("requested_at"), F.col("_ans.committed_at").alias("committed_at"),
    )

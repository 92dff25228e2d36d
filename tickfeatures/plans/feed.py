"""Jobs over the landed feed frames: decoding, rejects and feed health."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tickfeatures.config import SUBSCRIBED_PRODUCT
from tickfeatures.operators import decode
from tickfeatures.plans import job
from tickfeatures.sources.tables import read_table, spread

# DuckDB statement of the decoding rules over table feed_frames: one row per
# frame with its outcome, reason and tick fields.  Shared by the checks below.
CLASSIFIED_FRAMES_SQL = r"""
WITH f AS (
  SELECT DISTINCT frame_id, value FROM feed_frames
), p AS (
  SELECT frame_id, value,
         coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_object
  FROM f
), o AS (
  SELECT frame_id, value, is_object, CASE WHEN is_object THEN value END AS j FROM p
), q AS (
  SELECT *,
    CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN lower(json_extract_string(j, '$.type')) END AS msg_type,
    json_extract_string(j, '$.time') AS t_raw,
    CASE WHEN json_type(j, '$.price') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
         THEN json_extract_string(j, '$.price') END AS p_raw,
    CASE WHEN json_type(j, '$.product_id') <> 'NULL' THEN json_extract_string(j, '$.product_id') END AS product_id
  FROM o
), r AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z')
         THEN TRY_CAST(regexp_replace(t_raw, '(\.\d{6})\d+Z$', '\1Z') AS TIMESTAMPTZ) END AS ts,
    CASE WHEN regexp_full_match(p_raw, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(TRY_CAST(p_raw AS FLOAT))
         THEN TRY_CAST(p_raw AS FLOAT) END AS price
  FROM q
)
SELECT frame_id, value, is_object, msg_type,
  CASE WHEN value IS NULL THEN NULL
       WHEN NOT is_object THEN 'malformed_json'
       WHEN msg_type IS NULL THEN 'missing_type'
       WHEN msg_type <> 'ticker' THEN NULL
       WHEN ts IS NULL THEN 'bad_time'
       WHEN price IS NULL THEN 'bad_price'
       WHEN product_id IS NULL THEN 'missing_product' END AS reason,
  lower(trim(product_id)) AS ticker, ts, price
FROM r
"""

# Valid ticks, one per frame_id.
DECODE_TICKS_SQL = f"""
WITH c AS ({CLASSIFIED_FRAMES_SQL})
SELECT frame_id, ticker, ts, price FROM c
WHERE value IS NOT NULL AND is_object AND msg_type = 'ticker' AND reason IS NULL
"""

# Rejected frames with the first failed check.
REJECTED_FRAMES_SQL = f"""
WITH c AS ({CLASSIFIED_FRAMES_SQL})
SELECT frame_id, reason, value FROM c WHERE reason IS NOT NULL
"""

# Rejected frames per reason.
REJECT_COUNTS_SQL = f"""
WITH c AS ({CLASSIFIED_FRAMES_SQL})
SELECT reason, count(DISTINCT frame_id) AS frames FROM c WHERE reason IS NOT NULL GROUP BY reason
"""

# Frames per lower-cased message type over JSON objects.
MESSAGE_TYPE_COUNTS_SQL = f"""
WITH c AS ({CLASSIFIED_FRAMES_SQL})
SELECT msg_type, count(DISTINCT frame_id) AS frames FROM c WHERE is_object GROUP BY msg_type
"""

# Ticks of product ETH-USD.
SELECT_PRODUCTS_SQL = f"""
WITH t AS ({DECODE_TICKS_SQL})
SELECT * FROM t WHERE ticker IN ('eth-usd')
"""

# Frame ids landed more than once.
REDELIVERED_FRAMES_SQL = """
SELECT frame_id, count(*) AS copies FROM feed_frames GROUP BY frame_id HAVING count(*) > 1
"""


@job
def frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed frames, spread over the cluster's cores for decoding."""
    return spread(read_table(spark, base_dir, "feed_frames"))


@job
def feed_ticks(spark: SparkSession, base_dir: str, extra: Iterable[str] = ()) -> DataFrame:
    """Valid ticks decoded from ``feed_frames``."""
    return decode.decode_ticks(frames(spark, base_dir), extra)


@job
def decode_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed price ticks ``frame_id, ticker, ts, price``, one per valid frame."""
    return feed_ticks(spark, base_dir)


@job
def rejected_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of frames that cannot become ticks, with the first reason."""
    return decode.rejected_frames(frames(spark, base_dir))


@job
def reject_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected frames per reason, for feed monitoring."""
    return decode.reject_counts(rejected_frames(spark, base_dir))


@job
def message_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per type, letter case folded."""
    return decode.message_type_counts(frames(spark, base_dir))


def select_products(
    spark: SparkSession, base_dir: str, products: Iterable[str] = (SUBSCRIBED_PRODUCT,)
) -> DataFrame:
    """Ticks of the subscribed products only (by default ETH-USD)."""
    return decode.select_products(feed_ticks(spark, base_dir), products)


@job
def redelivered_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frame ids that landed more than once, with their number of copies."""
    return decode.redelivered_frames(frames(spark, base_dir).select("frame_id"))

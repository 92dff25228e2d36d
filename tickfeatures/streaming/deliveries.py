"""Live windows of ticks that land in deliveries, such as one an hour.

Each horizon is a stream that takes one delivery per micro-batch.  Before a
delivery, the watermark is the greatest event time of the earlier ones minus
the delay: windows that end by then have closed, and a tick that belongs to one
is dropped from it.  What a window lost shows when its row is compared with the
same window over all ticks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfeatures.config import LIVE_HORIZONS, WATERMARK_DELAY, WATERMARK_DELAY_US, Horizon
from tickfeatures.session import files_in, setting, shuffle_partitions, use_rocksdb_state

TICKS_PER_FILE = 5_000_000

WINDOW_KEY = ["fg_name", "ticker", "timestamp"]
WINDOW_SCHEMA = (
    "fg_name string, ticker string, timestamp bigint, price_avg float, price_max float, price_min float, "
    "ticks bigint, newest_ticks bigint"
)

# With several stateful steps in a query, Spark drops late rows by the watermark of one micro-batch earlier.
SEVERAL_STATEFUL_STEPS = "spark.sql.streaming.statefulOperator.allowMultiple"


def counted_windows(ticks: DataFrame, horizon: Horizon) -> DataFrame:
    """Features of each window with its number of ticks, for batches and streams.

    ``newest_ticks`` counts the ticks of the window's last slide.  The window is the first to close of those that hold
    them, so each tick is counted once per horizon.
    """
    in_last_slide = F.unix_micros("ts") >= F.unix_micros("window.end") - horizon.slide_us
    return (
        ticks.withColumn("window", F.window("ts", horizon.size, horizon.slide))
        .groupBy("ticker", "window")
        .agg(
            F.avg("price").cast("float").alias("price_avg"), F.max("price").alias("price_max"),
            F.min("price").alias("price_min"), F.count("*").alias("ticks"), F.count_if(in_last_slide).alias("newest_ticks"),
        )
        .select(
            F.lit(horizon.name).alias("fg_name"), "ticker", F.unix_micros("window.end").alias("timestamp"),
            "price_avg", "price_max", "price_min", "ticks", "newest_ticks",
        )
    )


def land(ticks: DataFrame, folder: str) -> int:
    """Write the deliveries one after the other into ``folder/landed``, each as equally many files; returns how many.

    ``ticks`` has ``ticker, ts, price, delivery``.  A stream reads files in the order of their times, so with that many
    files per micro-batch it takes one delivery at a time.  Empty files fill up small deliveries.
    """
    spark = ticks.sparkSession
    ticks.write.partitionBy("delivery").parquet(f"{folder}/staged")
    staged = spark.read.schema(ticks.schema).parquet(f"{folder}/staged")
    sizes = staged.groupBy("delivery").count().orderBy("delivery").collect()
    files = max((-(-s["count"] // TICKS_PER_FILE) for s in sizes), default=0)
    for s in sizes:
        path = f"{folder}/landed/{s.delivery}"
        rows = staged.where(F.col("delivery") == s.delivery).drop("delivery")
        (rows.repartition(files) if files > 1 else rows.coalesce(1)).write.parquet(path)
        for _ in range(files - sum(name.startswith("part-") for name in files_in(spark, path))):
            rows.limit(0).write.mode("append").parquet(path)
    return files


def delivered_windows(
    ticks: DataFrame, folder: str, horizons: Sequence[Horizon] = LIVE_HORIZONS, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Run a stream per horizon over the deliveries of ``ticks`` and return the windows that closed.

    ``folder`` is a new folder for the landed ticks, the checkpoints and the rows.  Without ticks there are no windows.
    """
    spark = ticks.sparkSession
    use_rocksdb_state(spark)
    files = land(ticks.select("ticker", "ts", "price", "delivery"), folder)
    if not files:
        return spark.createDataFrame([], WINDOW_SCHEMA)
    landed = (
        spark.readStream.schema(ticks.select("ticker", "ts", "price").schema)
        .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files).parquet(f"{folder}/landed")
    )
    with setting(spark, SEVERAL_STATEFUL_STEPS, "false"), shuffle_partitions(spark, 2 * files):
        queries = [
            counted_windows(landed.withWatermark("ts", delay), h)
            .writeStream.format("parquet").outputMode("append")
            .option("path", f"{folder}/windows/{h.name}").option("checkpointLocation", f"{folder}/checkpoints/{h.name}")
            .trigger(availableNow=True).start()
            for h in horizons
        ]
    for q in queries:
        q.awaitTermination()
    return reduce(DataFrame.unionByName, [spark.read.schema(WINDOW_SCHEMA).parquet(f"{folder}/windows/{h.name}") for h in horizons])


def with_losses(
    live: DataFrame, ticks: DataFrame, horizons: Sequence[Horizon] = LIVE_HORIZONS, delay_us: int = WATERMARK_DELAY_US
) -> DataFrame:
    """Every closed window over all ``ticks``, beside its row in ``live``.

    Adds ``live_avg, live_max, live_min``, null where the stream had no tick in time; ``late_ticks``, the ticks that the
    stream dropped from the window; and ``newly_late``, those of them that it dropped from no window before.
    """
    newest = ticks.agg(F.max(F.unix_micros("ts"))).first()[0]
    whole = reduce(DataFrame.unionByName, [counted_windows(ticks, h) for h in horizons])
    before = live.select(
        *WINDOW_KEY, *[F.col(f"price_{v}").alias(f"live_{v}") for v in ("avg", "max", "min")],
        F.col("ticks").alias("_ticks"), F.col("newest_ticks").alias("_newest"),
    )
    return whole.where(F.col("timestamp") <= F.lit(newest) - delay_us).join(before, WINDOW_KEY, "left").select(
        *WINDOW_KEY, "price_avg", "price_max", "price_min", "live_avg", "live_max", "live_min",
        (F.col("ticks") - F.coalesce("_ticks", F.lit(0))).alias("late_ticks"),
        (F.col("newest_ticks") - F.coalesce("_newest", F.lit(0))).alias("newly_late"),
    )

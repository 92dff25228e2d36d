"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` for a stream: a pattern that finds the table as one file and as a folder of files."""
    return table_path(base_dir, name)[:-1] + "[t]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``; columns are pruned by the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that arrives in fewer scan partitions than the cluster has cores.

    Parsing raw text is CPU-bound, so a feed landed as a handful of large
    files would otherwise be decoded by a handful of tasks.  Tables already
    split into at least as many partitions as cores are returned unchanged,
    so large inputs are never shuffled here.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df

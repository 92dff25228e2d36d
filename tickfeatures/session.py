"""Session settings and the shared folder where jobs write.

Jobs that write tables or streaming checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``.  Only on a local master with no
such setting is a private temporary folder used (and then registered as the
checkpoint folder); on a cluster that case is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

UTC_SETTINGS = {"spark.sql.session.timeZone": "UTC"}

# Settings this library relies on; sizes are for a large cluster and are overridden in tests.
# Shuffles start wide and adaptive execution coalesces them to about 256 MB per task,
# splits skewed join partitions and turns joins with a small measured side into broadcasts.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    # No web server: stage times come from explain(), query progress or the event log.
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(master: str | None = None, app_name: str = "tickfeatures") -> SparkSession.Builder:
    """A session builder carrying :data:`RECOMMENDED_SETTINGS`."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_SETTINGS.items():
        b = b.config(k, v)
    return b


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone of every time in the feed."""
    for k, v in UTC_SETTINGS.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tickfeatures-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the file system that the path names."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def files_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it does not exist."""
    p = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under a path, which may be a pattern."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return sum(fs.getContentSummary(s.getPath()).getLength() for s in fs.globStatus(p) or [])


def stored_version(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of a table's files; another one after any change."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(p, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()[:12]


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Queries started here see ``value``; the session's own value is then put back."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shuffle_partitions(spark: SparkSession, count: int) -> AbstractContextManager[None]:
    """Streams started here get ``count`` state partitions, for good; batch shuffles keep the session's number."""
    return setting(spark, "spark.sql.shuffle.partitions", str(count))


# A state partition for this many bytes of landed input, and at least so many.
STATE_PARTITION_BYTES = 128 << 20
LEAST_STATE_PARTITIONS = 16


def state_partitions(spark: SparkSession, landed: str) -> int:
    """How many state partitions a stream over the files in ``landed`` should start with.

    The number is fixed by a stream's first checkpoint, so a stream that starts on a large backlog, or that will grow,
    may be given more.  The session's shuffle partitions are the most.
    """
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(most, max(LEAST_STATE_PARTITIONS, -(-stored_bytes(spark, landed) // STATE_PARTITION_BYTES)))


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under :func:`checkpoint_root`."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, job: str, base_dir: str) -> str:
    """The folder that every run of ``job`` over the tables in ``base_dir`` shares."""
    return f"{checkpoint_root(spark)}/{job}-{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:12]}"


def kept_table(df: DataFrame, job: str, base_dir: str) -> DataFrame:
    """Write ``df`` as the table of ``job``, in place of that of an earlier run, and read it back."""
    path = f"{job_folder(df.sparkSession, job, base_dir)}/table"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For plans that read one costly input in several branches (the optimizer
    prunes each branch differently, so their scans are not shared): the
    branches then read the stored rows instead of decoding the input again.
    The rows survive the loss of an executor, unlike a cache.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names a provider of its own.

    Window state grows with open windows times keys; RocksDB holds it off the
    JVM heap and evicts closed windows far faster than the default in-memory
    store.  The provider is fixed per query at its first checkpoint.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, DEFAULT_STATE) == DEFAULT_STATE:
        spark.conf.set(key, ROCKSDB_STATE)

"""Session settings and shared-storage helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC calendar arithmetic and adaptive execution
# (runtime coalescing, skew-join splitting, broadcast of small sides).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "pitchside",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (UTC, adaptive execution)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def keep_stream_state_on_disk(spark: SparkSession) -> None:
    """Let new streams hold their state in RocksDB on the executors' disks instead of their memory.

    A provider that the session already names stays, and a resumed stream goes on with the one it began with.
    The store doesn't count its rows, which would take a second lookup for every write, so a stream's progress
    reports no total of state rows.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local session without that setting gets a fresh temporary folder, so
    that tests and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir() or folder
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder on shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchside-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def bounded_count(df: DataFrame, limit: int) -> int:
    """Count rows, but stop looking after ``limit + 1`` of them."""
    return df.limit(limit + 1).count()


def sized_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only when the side is proven to hold at most ``max_rows`` rows.

    Larger sides are left to the planner, which shuffles them (and may still
    broadcast at run time when adaptive execution measures them small).
    """
    if bounded_count(df, max_rows) <= max_rows:
        return F.broadcast(df)
    return df


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small dimension to the driver after checking its size."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is too large to inline")
    return rows

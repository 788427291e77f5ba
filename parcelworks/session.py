"""Session settings the library relies on.

All times are UTC: dates of timestamps, day boundaries and formatted times are
taken in UTC, so every entry point pins the session time zone. Durable scratch
data (streaming checkpoints, lineage cuts, staged writes) goes under the
folder the cluster names in ``spark.checkpoint.dir``. Shuffles get partitions
in proportion to the data, so a task's memory stays the same as tables grow.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

UTC = "UTC"

# Stored bytes per shuffle partition, and the sizes that tasks read from a shuffle and from files.
# A task may sort and join many inputs at once, and in memory rows take a multiple of their stored size.
BYTES_PER_PARTITION = 8 << 20
SHUFFLED_BYTES_PER_TASK = 16 << 20
FILE_BYTES_PER_TASK = 32 << 20


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (dates of timestamps are UTC dates)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def fit_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Let shuffles start with enough partitions for tables of this size.

    There are never fewer than before or than the session's ``spark.sql.shuffle.partitions``,
    as a job may also read smaller folders; adaptive execution joins small partitions again.
    """
    number = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    fewest = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(spark.conf.get(number, None) or 0))
    spark.conf.set(number, str(max(fewest, -(-stored_bytes // BYTES_PER_PARTITION))))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(SHUFFLED_BYTES_PER_TASK))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(FILE_BYTES_PER_TASK))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (a static setting of the session). Only a
    local-mode session without it (a laptop or a test run) gets a fresh private
    folder, registered as the context's checkpoint folder so later calls agree.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; a cluster needs a shared folder for checkpoints")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelworks-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "parcelworks", driver_memory: str = "8g"
) -> SparkSession:
    """A session configured for these jobs: UTC, adaptive execution, no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark

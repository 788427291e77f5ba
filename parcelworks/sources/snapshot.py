"""Snapshots: complete, immutable copies of the business tables.

A snapshot is a folder ``<base>/<snapshot_id>`` with one Parquet dataset per
table. Orders are partitioned by the UTC year-month of ``created_at``
(``created_month``), so reports over a period read only its months. The
snapshot becomes visible only when its ``_manifest`` (table name and row count
per table) is written, which happens after every table is written; a run that
fails half-way leaves no manifest, so readers never see a partial snapshot,
and a rerun with the same id overwrites the partial files. An existing
published snapshot is never written over.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from parcelworks.schema import BUSINESS_TABLES, SCHEMAS
from parcelworks.session import checkpoint_root
from parcelworks.sources.tables import Catalog

MANIFEST = "_manifest"
# Tables written at the same time by one snapshot.
WRITERS = 4
MONTH_COLUMN = "created_month"

MANIFEST_SCHEMA = StructType([StructField("table_name", StringType(), False), StructField("rows_written", LongType(), False)])


class SnapshotExistsError(RuntimeError):
    """The target snapshot is already published."""


def new_snapshot_id(prefix: str = "snapshot") -> str:
    """A fresh, sortable snapshot id."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"


def is_published(spark: SparkSession, path: str) -> bool:
    """Whether the snapshot has its manifest; an empty one is left from a write that failed."""
    try:
        return bool(spark.read.schema(MANIFEST_SCHEMA).json(f"{path}/{MANIFEST}").limit(1).collect())
    except AnalysisException:
        return False


def _prepare(name: str, df: DataFrame) -> DataFrame:
    cols = SCHEMAS[name].fieldNames()
    df = df.select(*[F.col(c).cast(SCHEMAS[name][c].dataType) for c in cols])
    if name == "delivery_orders":
        df = df.withColumn(MONTH_COLUMN, F.date_format("created_at", "yyyy-MM"))
    return df


def write_table(name: str, df: DataFrame, path: str) -> None:
    """Write one table of a snapshot (orders partitioned by creation month)."""
    out = _prepare(name, df)
    if name == "delivery_orders":
        # Group rows by month before the partitioned write; adaptive execution
        # sizes the write tasks and splits a very large month across several.
        out.hint("rebalance", MONTH_COLUMN).write.mode("overwrite").partitionBy(MONTH_COLUMN).parquet(path)
    else:
        out.write.mode("overwrite").parquet(path)


def write_snapshot(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    base: str,
    snapshot_id: str | None = None,
    logs: dict[str, DataFrame] | None = None,
) -> tuple[str, DataFrame]:
    """Write ``tables`` as snapshot ``base/snapshot_id`` and publish it.

    ``logs`` (for example the outcome rows of the rule that produced the
    tables) are written first, under ``_log/<name>``. Returns the snapshot
    folder and the manifest (table_name, rows_written); the row counts are
    read back from the written files' metadata.
    """
    sid = snapshot_id or new_snapshot_id()
    target = f"{base.rstrip('/')}/{sid}"
    if is_published(spark, target):
        raise SnapshotExistsError(f"snapshot {target} is already published")
    for name, df in (logs or {}).items():
        df.write.mode("overwrite").parquet(log_path(target, name))

    def write_one(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        write_table(name, df, f"{target}/{name}")
        return name, spark.read.schema(SCHEMAS[name]).parquet(f"{target}/{name}").count()

    # The tables are independent, so their write jobs run side by side.
    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        rows = list(pool.map(write_one, tables.items()))
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").json(f"{target}/{MANIFEST}")
    return target, spark.read.schema(MANIFEST_SCHEMA).json(f"{target}/{MANIFEST}")


def log_path(target: str, name: str) -> str:
    """Folder of log ``name`` inside snapshot folder ``target``."""
    return f"{target}/_log/{name}"


def open_snapshot(spark: SparkSession, path: str, feed: str | None = None) -> Catalog:
    """A clean catalog over a published snapshot, with the change feed stored at ``feed``."""
    if not is_published(spark, path):
        raise FileNotFoundError(f"no published snapshot at {path}")
    return Catalog(spark, path, suffix="", clean=True, feed=feed)


def current_tables(cat: Catalog) -> dict[str, DataFrame]:
    """Every business table of ``cat``, orders with repeated rows once."""
    return {name: (cat.orders() if name == "delivery_orders" else cat.table(name)) for name in BUSINESS_TABLES}


def snapshot_base(spark: SparkSession) -> str:
    """Where ready-made jobs publish snapshots: under the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/snapshots"

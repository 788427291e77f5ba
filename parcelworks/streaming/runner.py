"""Running change-feed streams with exactly-once, restartable outputs.

Every stream reads the change feed with its declared schema through Spark's
file source and hands each micro-batch to a ``foreachBatch`` function. Each
function writes its output for micro-batch ``n`` into its own folder
``<sink>/<output>/batch_id=n`` in overwrite mode, so a micro-batch that is
re-run after a failure replaces its own partial output instead of adding to
it, and the checkpoint makes a restart resume at the first uncommitted
micro-batch. Outputs are append-only: later micro-batches add folders and
never rewrite earlier ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from parcelworks.schema import SCHEMAS
from parcelworks.session import checkpoint_root, ensure_utc
from parcelworks.sources.tables import Catalog

BATCH = "batch_id"

BatchFunction = Callable[[DataFrame, int], None]
# State stays on the executors' disks, with only a cache in memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def feed_source_path(root: str) -> str:
    """Glob of the change feed dataset in a data folder (file streams read folders or globs)."""
    return f"{root.rstrip('/')}/change_feed.parquet*"


def read_feed_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The change feed as a stream, read with its declared schema."""
    ensure_utc(spark)
    reader = spark.readStream.schema(SCHEMAS["change_feed"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def stored_rows(cat: Catalog, table: str, columns: list[str]) -> DataFrame:
    """A business table as a stream: its rows arrive once, those of files added later when they appear."""
    ensure_utc(cat.spark)
    schema = StructType([f for f in SCHEMAS[table].fields if f.name in columns])
    path = cat.path(table)
    # A pattern that fits this path alone, as a file stream takes a single file only by pattern.
    return cat.spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]").select(*columns)


def write_batch_output(df: DataFrame, sink: str, output: str, batch_id: int) -> None:
    """Write one micro-batch's rows of one output, replacing a partial earlier attempt."""
    df.write.mode("overwrite").parquet(f"{sink}/{output}/{BATCH}={batch_id}")


def read_output(spark: SparkSession, sink: str, output: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All written micro-batches of one output (optionally only those before ``before``)."""
    full = StructType([*schema.fields, StructField(BATCH, LongType(), True)])
    try:
        df = spark.read.schema(full).option("basePath", f"{sink}/{output}").parquet(f"{sink}/{output}/{BATCH}=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
    return df if before is None else df.filter(F.col(BATCH) < before)


def latest_per_key(rows: DataFrame, touched: DataFrame, key: str) -> DataFrame:
    """Rows of the last micro-batch that recomputed each key.

    ``touched`` holds (key, batch_id) of every key a micro-batch recomputed;
    a key recomputed to nothing in its last micro-batch has no rows.
    """
    last = touched.groupBy(key).agg(F.max(BATCH).alias("_last"))
    j = rows.join(last, key)
    return j.filter(F.col(BATCH) == F.col("_last")).drop("_last", BATCH)


def run_stream(
    spark: SparkSession,
    name: str,
    source: str | DataFrame,
    process: BatchFunction,
    checkpoint: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
    per_key: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start the stream ``name`` with ``process`` per micro-batch.

    ``source`` is the path of the feed, or a stream that already holds one row of
    state per key. ``per_key`` turns the feed into such a stream; a micro-batch then
    holds the keys whose state changed.

    With ``available_now`` the query processes what is there and stops; the
    caller waits with ``awaitTermination``.
    """
    ckpt = checkpoint or f"{checkpoint_root(spark)}/streams/{name}-{uuid.uuid4().hex[:8]}/checkpoint"
    stream = read_feed_stream(spark, source, max_files) if isinstance(source, str) else source
    stream = stream if per_key is None else per_key(stream)
    keyed = per_key is not None or not isinstance(source, str)
    if keyed:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = stream.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:6]}").outputMode("update" if keyed else "append")
    writer = writer.foreachBatch(process).option("checkpointLocation", ckpt)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def new_sink(spark: SparkSession, name: str) -> str:
    """A fresh output folder for stream ``name`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/streams/{name}-{uuid.uuid4().hex[:8]}"

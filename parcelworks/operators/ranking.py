"""Global row numbering without a single-partition window.

``Window.orderBy`` with no partition key moves every row into one task. Here
rows are range-partitioned on the sort key, sorted inside each partition and
written once to the shared checkpoint folder together with their partition and
their index in it. A row's position is then its index plus the number of rows
in the partitions before. Both the counts and the rows are read from the
written table: range bounds are sampled anew by every plan that asks for them,
so computing the two separately could give them different partitions. The
offsets form a table of one row per partition, a size bounded by the partition
count, which is what gets broadcast.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def global_positions(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based ``name`` column numbering the rows in ``order``.

    ``order`` must be a total order (end it with a unique key).
    """
    tagged = _ranked(df, order, partitions)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).select("_part", F.coalesce(F.col("_before"), F.lit(0)).alias("_before"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.col("_before") + F.col("_idx") + 1).alias(name),
        *[c for c in df.columns],
    )


def global_slice(df: DataFrame, order: list[Column], choose: Callable[[int], tuple[int, int]], name: str = "position") -> tuple[DataFrame, int]:
    """Some consecutive rows of ``df`` in ``order`` with their 1-based positions, and the number of all rows.

    ``choose`` gets that number and returns how many rows to skip and to take.
    Row counts per partition tell where the rows lie, so only that stretch of
    those partitions is read, however far down it is.
    """
    tagged = _ranked(df, order, None)
    sizes = sorted(tagged.groupBy("_part").count().collect())
    total = sum(size for _, size in sizes)
    skip, take = choose(total)
    before, wanted, position = 0, F.lit(False), F.lit(None).cast("long")
    for part, size in sizes:
        low, high = max(skip - before, 0), min(skip + take - before, size) - 1
        if low <= high:
            here = F.col("_part") == part
            wanted = wanted | (here & F.col("_idx").between(low, high))
            position = F.when(here, F.col("_idx") + (before + 1)).otherwise(position)
        before += size
    return tagged.where(wanted).select(position.alias(name), *df.columns), total


def _ranked(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """``df`` stored in ``order`` with each row's partition ``_part`` and index ``_idx`` in it."""
    spark = df.sparkSession
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_rowid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_rowid"), 33).cast("int").alias("_part"),
        (F.col("_rowid").bitwiseAND(F.lit(_LOW_BITS))).alias("_idx"),
    )
    path = f"{checkpoint_root(spark)}/ranked-{uuid.uuid4().hex}"
    tagged.drop("_rowid").write.parquet(path)
    return spark.read.schema(tagged.drop("_rowid").schema).parquet(path)

"""Connected components of very large graphs by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.storage import fresh_number, write_once


def _renamed(rows: DataFrame, column: str, step: DataFrame) -> DataFrame:
    """``rows`` with ``column`` replaced by the vertex that it was merged into, if any."""
    moved = step.select(fresh_number(step["v"]).alias("_v"), F.col("into").alias("_into"))
    joined = rows.join(moved, fresh_number(F.col(column)) == F.col("_v"), "left")
    return joined.withColumn(column, F.coalesce("_into", column)).drop("_v", "_into")


def connected(links: DataFrame) -> DataFrame:
    """``v`` and ``root`` for every vertex of ``links`` (``a``, ``b``) but the roots themselves.

    Each round merges every vertex into its smallest neighbour, if that is smaller, and
    keeps the links between what is left. Vertices are hashes, so their order is random
    and the number of rounds grows with the logarithm of the longest chain.
    """
    steps = []
    left = write_once(links.select("a", "b").where("a != b").distinct(), "links")
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("into")).where("into < v")
        steps.append(step := write_once(step, "merged"))
        left = write_once(_renamed(_renamed(left, "a", step), "b", step).where("a != b").distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("v"), F.col("a").alias("root")).limit(0)
    found = steps[-1].withColumnRenamed("into", "root")
    for step in reversed(steps[:-1]):
        found = found.unionByName(_renamed(step.withColumnRenamed("into", "root"), "root", found.withColumnRenamed("root", "into")))
        # a vertex that others were merged into may have been merged again; its root is the same
        found = write_once(found.dropDuplicates(["v"]), "roots")
    return found

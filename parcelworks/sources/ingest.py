"""Ingest: raw export to a clean snapshot, with a quarantine.

Per table, identical repeated rows are kept once. A row is then quarantined
when its id is shared with a different row, when it is one of several
payments or reviews of the same order, or when one of its references points
to no kept parent row; the last rule cascades because parents are processed
first and children are checked against the parents' kept rows. The kept rows
of each table are written before its children are checked, and the children
read them back, so each table's plan starts from files rather than from the
whole chain of its ancestors. Each table's classification is persisted while
its kept and quarantined rows are written and counted; a lost block is
recomputed from the table's own plan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from parcelworks.schema import BUSINESS_TABLES, FOREIGN_KEYS
from parcelworks.sources.snapshot import MANIFEST, MANIFEST_SCHEMA, WRITERS, write_table
from parcelworks.sources.tables import Catalog

SUMMARY_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("rows_read", LongType(), False),
    StructField("duplicates_dropped", LongType(), False),
    StructField("rows_quarantined", LongType(), False),
    StructField("rows_kept", LongType(), False),
])

# Tables where one row per order is allowed.
ONE_PER_ORDER = ("payments", "reviews")


def _first_reason(reasons: list[Column]) -> Column:
    return reduce(lambda acc, r: F.coalesce(acc, r), reasons)


COPIES = "_copies"


def classify(name: str, rows: DataFrame, kept_parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of ``name`` with a quarantine ``reason`` (null when kept) and their number of copies.

    Whole rows are moved once, to the task of their id. References are checked
    on ids and keys alone: rows that share an id are quarantined for that, so
    for all others the id stands for the row.
    """
    distinct = rows.repartition("id").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(COPIES))
    shared = distinct.groupBy(F.col("id").alias("any_id")).agg(F.count(F.lit(1)).alias("n_id"))
    out = distinct.join(shared, distinct["id"] == shared["any_id"])
    reasons: list[Column] = [F.when(F.col("n_id") > 1, F.lit("conflicting_id"))]
    found = []  # (id, number of the reason), the first reasons first
    names = []
    if name in ONE_PER_ORDER:
        per_order = distinct.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_ord")).filter("n_ord > 1").select(F.col("order_id").alias("dup_order"))
        keys = rows.select("id", "order_id")
        found.append(keys.join(per_order, keys["order_id"] == per_order["dup_order"], "left_semi").select("id", F.lit(len(names)).alias("n")))
        names.append("several_per_order")
    for fk in FOREIGN_KEYS:
        if fk.table != name:
            continue
        parent = kept_parents[fk.parent].select(F.col("id").alias("parent_id"))
        keys = rows.select("id", F.col(fk.column).alias("key")).filter(F.col("key").isNotNull())
        found.append(keys.join(parent, keys["key"] == parent["parent_id"], "left_anti").select("id", F.lit(len(names)).alias("n")))
        names.append(f"orphan_{fk.column}")
    if found:
        first = reduce(DataFrame.unionByName, found).groupBy(F.col("id").alias("bad_id")).agg(F.min("n").alias("n_reason"))
        out = out.join(first, out["id"] == first["bad_id"], "left")
        reasons += [F.when(F.col("n_reason") == n, F.lit(reason)) for n, reason in enumerate(names)]
    return out.select(*rows.columns, COPIES, _first_reason(reasons).alias("reason"))


def _levels() -> list[list[str]]:
    """The business tables grouped so that every table comes after the tables it references."""
    done: set[str] = set()
    levels = []
    left = list(BUSINESS_TABLES)
    while left:
        level = [t for t in left if all(fk.parent in done for fk in FOREIGN_KEYS if fk.table == t and fk.parent != t)]
        levels.append(level)
        done.update(level)
        left = [t for t in left if t not in done]
    return levels


def ingest_snapshot(spark: SparkSession, raw: Catalog, target: str, quarantine: str) -> DataFrame:
    """Clean ``raw`` into the snapshot ``target`` and the quarantine ``quarantine``.

    Returns one summary row per table; rows_read = duplicates_dropped +
    rows_quarantined + rows_kept. Tables of one dependency level are processed
    side by side. The snapshot is published (its manifest written) only after
    every table is written.
    """
    kept: dict[str, DataFrame] = {}

    def ingest_one(name: str) -> tuple[str, int, int, int, int]:
        classified = classify(name, raw.table(name), kept).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_table(name, classified.filter(F.col("reason").isNull()).drop("reason", COPIES), f"{target}/{name}")
            classified.filter(F.col("reason").isNotNull()).drop(COPIES).write.mode("overwrite").parquet(f"{quarantine}/{name}")
            counts = classified.agg(
                F.sum(COPIES).alias("read"),
                F.count_if(F.col("reason").isNull()).alias("kept"),
                F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
            ).first()
        finally:
            classified.unpersist()
        rows_read = int(counts["read"] or 0)
        n_kept, n_quarantined = int(counts["kept"]), int(counts["quarantined"])
        return name, rows_read, rows_read - n_kept - n_quarantined, n_quarantined, n_kept

    results: dict[str, tuple[str, int, int, int, int]] = {}
    for level in _levels():
        with ThreadPoolExecutor(max_workers=WRITERS) as pool:
            for row in pool.map(ingest_one, level):
                results[row[0]] = row
        for name in level:
            # Children are checked against the kept rows as written, so their
            # plans start from these files.
            kept[name] = Catalog(spark, target, suffix="", clean=True).table(name)
    summary = [results[name] for name in BUSINESS_TABLES]
    manifest = [(name, kept_rows) for name, _, _, _, kept_rows in summary]
    spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").json(f"{target}/{MANIFEST}")
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)

"""Data-quality checks: key uniqueness, orphan references, form validation, change logs.

Each check is one aggregation or anti join per key, driven by the key lists
of :mod:`parcelworks.schema`, and the per-key results are stacked with
``unionByName`` into one DataFrame so a single job evaluates them all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from parcelworks.schema import CLIENT_FORM, FOREIGN_KEYS, UNIQUE_KEYS, FormSpec
from parcelworks.sources.tables import Catalog, drop_copies


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_unique(cat: Catalog) -> DataFrame:
    """Every value held by more than one row of a primary or unique key (exact comparison).

    All keys are stacked as (table, column, value) rows and counted in one
    aggregation, partially aggregated before its single shuffle, so a value
    held by many rows never travels as many rows.
    """
    stacked = _union([
        cat.table(key.table, [key.column]).select(
            F.lit(key.table).alias("table_name"),
            F.lit(key.column).alias("key_column"),
            F.col(key.column).cast("string").alias("key_value"),
        )
        for key in UNIQUE_KEYS
    ])
    counts = stacked.groupBy("table_name", "key_column", "key_value").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") > 1).select("table_name", "key_column", "key_value", F.col("n").cast("bigint").alias("n"))


def check_foreign_keys(cat: Catalog) -> DataFrame:
    """Distinct (table, column, row id, value) whose non-null value matches no parent id."""
    parts = []
    for fk in FOREIGN_KEYS:
        child = cat.table(fk.table, ["id", fk.column]).filter(F.col(fk.column).isNotNull())
        parent = cat.table(fk.parent, ["id"]).select(F.col("id").alias("parent_id"))
        orphans = child.join(parent, child[fk.column] == parent["parent_id"], "left_anti")
        parts.append(
            orphans.select(
                F.lit(fk.table).alias("table_name"),
                F.lit(fk.column).alias("column_name"),
                F.col("id").alias("row_id"),
                F.col(fk.column).cast("bigint").alias("missing_id"),
            ).distinct()
        )
    return _union(parts)


def integrity_summary(cat: Catalog) -> DataFrame:
    """Violation counts per unique key and per foreign key, keys without violations included."""
    spark = cat.spark
    keys_schema = StructType([
        StructField("check", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("column_name", StringType(), False),
    ])
    keys = spark.createDataFrame(
        [("unique", k.table, k.column) for k in UNIQUE_KEYS] + [("foreign_key", f.table, f.column) for f in FOREIGN_KEYS],
        keys_schema,
    )
    dup = check_unique(cat).groupBy("table_name", "key_column").agg(F.count(F.lit(1)).alias("v")).select(
        F.lit("unique").alias("k_check"), F.col("table_name").alias("k_table"), F.col("key_column").alias("k_column"), "v"
    )
    orphan = check_foreign_keys(cat).groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("v")).select(
        F.lit("foreign_key").alias("k_check"), F.col("table_name").alias("k_table"), F.col("column_name").alias("k_column"), "v"
    )
    counts = dup.unionByName(orphan)
    cond = (keys["check"] == counts["k_check"]) & (keys["table_name"] == counts["k_table"]) & (keys["column_name"] == counts["k_column"])
    return keys.join(counts, cond, "left").select(
        "check", "table_name", "column_name", F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations")
    )


# Leading and trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# local@domain: one '@', a non-empty local part, a '.' inside the domain, no white space.
_EMAIL_SHAPE = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+$"


def stripped(c: F.Column) -> F.Column:
    """The text without leading and trailing white space."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def validate_rows(rows: DataFrame, form: FormSpec = CLIENT_FORM, key: str = "id") -> DataFrame:
    """One row per input row and failed field rule: (id, field, error).

    Values are stripped first. A missing (null or blank) value fails only
    ``required``; a present one may fail ``too_long`` and ``bad_email``.
    Lengths count Unicode code points.
    """
    checks = []
    for rule in form.fields:
        v = stripped(F.col(rule.column).cast("string"))
        missing = v.isNull() | (v == F.lit(""))
        errors = []
        if rule.required:
            errors.append(F.when(missing, F.lit("required")))
        if rule.max_length is not None:
            errors.append(F.when(~missing & (F.char_length(v) > rule.max_length), F.lit("too_long")))
        if rule.email:
            errors.append(F.when(~missing & ~v.rlike(_EMAIL_SHAPE), F.lit("bad_email")))
        checks.append(F.struct(F.lit(rule.column).alias("field"), F.array_compact(F.array(*errors)).alias("errors")))
    per_field = rows.select(F.col(key).alias("id"), F.explode(F.array(*checks)).alias("c"))
    return per_field.select("id", F.col("c.field").alias("field"), F.explode("c.errors").alias("error"))


def validate_client_accounts(cat: Catalog) -> DataFrame:
    """Form validation of every stored client account."""
    return validate_rows(cat.table("client_accounts"), CLIENT_FORM)


CLIENT_FIELDS = ("full_name", "email", "phone", "status")


def latest_client_images(cat: Catalog) -> DataFrame:
    """Per known client, its last client-update image in (event_ts, event_id) order."""
    events = cat.table("change_feed", ["event_id", "event_ts", "topic", "op", "client_id", "new_status", "full_name", "email", "phone"])
    events = drop_copies(events.filter((F.col("topic") == "client") & (F.col("op") == "update") & F.col("client_id").isNotNull()), "event_id")
    latest = events.groupBy("client_id").agg(
        F.max_by(
            F.struct("full_name", "email", "phone", F.col("new_status").alias("status")),
            F.struct("event_ts", "event_id"),
        ).alias("img")
    )
    return latest.select("client_id", *[F.col(f"img.{c}").alias(c) for c in CLIENT_FIELDS])


def change_log(cat: Catalog) -> DataFrame:
    """Clients whose last update image differs from the stored row, with the changed field names."""
    old = cat.table("client_accounts", ["id", *CLIENT_FIELDS]).alias("old")
    new = latest_client_images(cat).alias("new")
    joined = old.join(new, F.col("old.id") == F.col("new.client_id"))
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in CLIENT_FIELDS])
    )
    return joined.select(F.col("old.id").alias("id"), F.lit("changed").alias("action"), changed.alias("changed_fields")).filter(
        F.size("changed_fields") > 0
    )

"""Client accounts over time and under more than one registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.operators import feed
from parcelworks.operators.integrity import CLIENT_FIELDS, stripped, validate_rows
from parcelworks.sources.tables import Catalog


def client_history(cat: Catalog) -> DataFrame:
    """Every version of every account's details, with the period it was valid.

    Version 1 is the stored row. Updates follow in the order in which they happened; one
    that changes none of the four details starts no version. Windows hold one account's
    own updates.
    """
    stored = cat.table("client_accounts", ["id", *CLIENT_FIELDS]).withColumnRenamed("id", "client_id")
    first = stored.select("client_id", *CLIENT_FIELDS, F.lit(None).cast("timestamp").alias("event_ts"), F.lit(None).cast("bigint").alias("event_id"))
    updates = feed.events(cat, "client", columns=["client_id", "new_status", *CLIENT_FIELDS[:3]]).withColumnRenamed("new_status", "status")
    known = updates.join(stored.select(F.col("client_id").alias("known")), F.col("client_id") == F.col("known"), "left_semi")
    in_order = Window.partitionBy("client_id").orderBy(F.col("event_id").isNotNull(), "event_ts", "event_id")
    image = F.struct(*CLIENT_FIELDS)
    states = first.unionByName(known.select(*first.columns)).withColumn("before", F.lag(image).over(in_order))
    versions = states.where(F.col("event_id").isNull() | ~F.col("before").eqNullSafe(image))
    return versions.select(
        "client_id",
        F.row_number().over(in_order).cast("bigint").alias("version"),
        *CLIENT_FIELDS,
        F.col("event_ts").alias("valid_from"),
        F.lead("event_ts").over(in_order).alias("valid_to"),
    )


def merge_client_accounts(cat: Catalog) -> DataFrame:
    """Accounts to merge: ``merged_id``, the account that stays as ``kept_id``, and how many orders move.

    Accounts with the same valid e-mail, letter case and outer white space aside, belong to
    one client. The first registered stays.
    """
    accounts = cat.table("client_accounts")
    invalid = validate_rows(accounts).where(F.col("field") == "email").select(F.col("id").alias("invalid_id"))
    valid = accounts.join(invalid, F.col("id") == F.col("invalid_id"), "left_anti")
    valid = valid.select("id", "registration_date", F.lower(stripped(F.col("email"))).alias("address"))
    kept = valid.groupBy(F.col("address").alias("same")).agg(
        F.min(F.struct("registration_date", "id")).alias("first"), F.count(F.lit(1)).alias("n")
    )
    merged = valid.join(kept.where("n > 1"), F.col("address") == F.col("same")).where(F.col("id") != F.col("first.id"))
    merged = merged.select(F.col("id").alias("merged_id"), F.col("first.id").alias("kept_id"))
    orders = cat.orders_matching(merged, ["client_id"], on="client_id").groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
    return merged.join(orders, F.col("merged_id") == F.col("client_id"), "left").select(
        "merged_id", "kept_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("orders_moved")
    )


def tables_after_merge(cat: Catalog, merged: DataFrame) -> dict[str, DataFrame]:
    """Accounts without the merged ones, and orders that refer to the accounts that stay."""
    accounts, orders = cat.table("client_accounts"), cat.orders()
    moved = orders.join(merged.select("merged_id", "kept_id"), F.col("client_id") == F.col("merged_id"), "left")
    return {
        "client_accounts": accounts.join(merged, F.col("id") == F.col("merged_id"), "left_anti"),
        "delivery_orders": moved.withColumn("client_id", F.coalesce("kept_id", "client_id")).select(*orders.columns),
    }

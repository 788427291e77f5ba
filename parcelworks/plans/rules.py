"""Ready-made rule jobs: the rules applied to the requests of the change feed.

A rule job writes the tables it changes as a new snapshot (under the shared
checkpoint folder), together with its per-request outcome rows, publishes the
snapshot, and returns the outcome rows as written.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.operators import history, nightly, rules, writes
from parcelworks.plans import defaults as d
from parcelworks.sources import snapshot
from parcelworks.sources.tables import Catalog


def publish(
    spark: SparkSession, name: str, outcomes: DataFrame, tables: dict[str, DataFrame], shared: list[DataFrame] | None = None
) -> DataFrame:
    """Write ``tables`` and the outcome log ``name`` as a new snapshot; return the logged outcomes.

    ``shared`` (default: the outcomes) are the intermediate results that both
    the log and the tables are built from; they are persisted while the
    snapshot is written so they are computed once. Persisted blocks keep their
    lineage, so a lost executor's blocks are recomputed.
    """
    kept = [df.persist(StorageLevel.MEMORY_AND_DISK) for df in (shared if shared is not None else [outcomes])]
    try:
        target, _ = snapshot.write_snapshot(
            spark, tables, snapshot.snapshot_base(spark), snapshot.new_snapshot_id(name), logs={name: outcomes}
        )
    finally:
        for df in kept:
            df.unpersist()
    return spark.read.parquet(snapshot.log_path(target, name))


def price_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Price the quoted orders; publishes the repriced orders and returns the request outcomes."""
    cat = Catalog(spark, root)
    outcomes = rules.price_deliveries(cat)
    return publish(spark, "price_deliveries", outcomes.drop("event_ts"), {"delivery_orders": rules.priced_orders(cat, outcomes)})


def recompute_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Recompute every order's goods total; publishes the orders and returns old and new totals."""
    cat = Catalog(spark, root)
    return publish(spark, "recompute_order_totals", rules.recompute_order_totals(cat), {"delivery_orders": rules.orders_with_totals(cat)})


def add_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Append the requested lines; publishes lines and touched orders' totals, returns the outcomes."""
    cat = Catalog(spark, root)
    outcomes = rules.add_order_items(cat)
    items = rules.items_after_adding(cat, outcomes)
    touched = outcomes.filter(F.col("outcome") == "added").select("order_id")
    tables = {"order_items": items, "delivery_orders": rules.orders_with_totals(cat, items, touched)}
    return publish(spark, "add_order_items", outcomes, tables)


def remove_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Delete the requested lines; publishes lines and affected orders' totals, returns the outcomes."""
    cat = Catalog(spark, root)
    outcomes = rules.remove_order_items(cat)
    items = rules.items_after_removing(cat, outcomes)
    touched = outcomes.filter("removed").select("order_id")
    tables = {"order_items": items, "delivery_orders": rules.orders_with_totals(cat, items, touched)}
    return publish(spark, "remove_order_items", outcomes, tables)


def apply_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply the status requests; publishes the orders' new statuses and times, returns the outcomes."""
    cat = Catalog(spark, root)
    followed = rules.follow_status_requests(cat)
    orders = rules.orders_after_status_changes(cat, rules.end_states_of(rules.summary_of(followed)))
    outcomes = rules.outcomes_of(followed).drop("event_ts")
    return publish(spark, "apply_status_changes", outcomes, {"delivery_orders": orders}, shared=[followed])


def stamp_status_times(spark: SparkSession, root: str) -> DataFrame:
    """Stage times after free status edits as at the default time."""
    return rules.stamp_status_times(Catalog(spark, root), d.AS_OF)


def assign_couriers(spark: SparkSession, root: str) -> DataFrame:
    """Dispatch every confirmed order; publishes the assigned orders and returns the assignments."""
    cat = Catalog(spark, root)
    assignments = rules.assign_couriers(cat)
    return publish(spark, "assign_couriers", assignments, {"delivery_orders": rules.orders_after_dispatch(cat, assignments, d.AS_OF)})


def archive_deactivated_clients(spark: SparkSession, root: str) -> DataFrame:
    """Archive deactivated clients; publishes the archive and the updated accounts, returns the archive rows."""
    cat = Catalog(spark, root)
    archive = rules.archive_deactivated_clients(cat)
    tables = {"clients_archive": nightly.grown_archive(cat, archive), "client_accounts": rules.clients_after_updates(cat)}
    return publish(spark, "archive_deactivated_clients", archive, tables)


def guard_courier_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Delete fired staff unless blocked; publishes staff and orders (courier cleared), returns the checks."""
    cat = Catalog(spark, root)
    checks = rules.guard_courier_deletes(cat)
    return publish(spark, "guard_courier_deletes", checks, writes.tables_after_delete(cat, "staff", checks.select("staff_id")))


def delete_roles(spark: SparkSession, root: str) -> DataFrame:
    """Delete every staff role that may go, with its staff; publishes roles, staff and orders, returns the checks."""
    cat = Catalog(spark, root)
    checks = rules.delete_roles(cat)
    return publish(spark, "delete_roles", checks, writes.tables_after_delete(cat, "staff_roles", checks.select("role_id")))


def merge_client_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Merge accounts of one e-mail; publishes accounts and orders, returns the merged accounts."""
    cat = Catalog(spark, root)
    merged = history.merge_client_accounts(cat)
    return publish(spark, "merge_client_accounts", merged, history.tables_after_merge(cat, merged))


JOBS = (
    "delete_roles",
    "merge_client_accounts",
    "price_deliveries",
    "recompute_order_totals",
    "add_order_items",
    "remove_order_items",
    "apply_status_changes",
    "stamp_status_times",
    "assign_couriers",
    "archive_deactivated_clients",
    "guard_courier_deletes",
)

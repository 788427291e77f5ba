"""The nightly batch: the whole change feed applied to the current tables.

Status requests, order-line events, client updates and delivery quotes are
each reduced to one change row per order, line or client by their rules; the
orders then meet their three change sets (status and stage times, delivery
cost, goods total) in one pass of joins on the order id. The change sets are
written to working tables first: all their steps are keyed by order or line, so
Spark would otherwise run them in the same tasks as the joins, each with sort
buffers of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.operators import lines, rules
from parcelworks.operators.ranking import global_positions
from parcelworks.schema import SCHEMAS, STAGE_TIME_COLUMNS
from parcelworks.session import checkpoint_root
from parcelworks.sources.tables import Catalog


def _written(changes: DataFrame, label: str) -> DataFrame:
    """``changes`` written to a working table under the shared checkpoint folder and read back."""
    path = f"{checkpoint_root(changes.sparkSession)}/{label}-{uuid.uuid4().hex}"
    changes.write.parquet(path)
    return changes.sparkSession.read.schema(changes.schema).parquet(path)


def archive_rows(archive: DataFrame, start: int = 0) -> DataFrame:
    """Archive rows with new increasing ``archive_id`` values after ``start``, in deactivation order."""
    numbered = global_positions(archive, [F.col("deactivation_date").asc(), F.col("event_id").asc(), F.col("client_id").asc()], name="pos")
    return numbered.select((F.lit(start) + F.col("pos")).alias("archive_id"), *archive.columns).select(*SCHEMAS["clients_archive"].fieldNames())


def grown_archive(cat: Catalog, added: DataFrame) -> DataFrame:
    """The stored client archive, if there is one, with the rows ``added`` after it."""
    earlier = cat.stored("clients_archive")
    if earlier is None:
        return archive_rows(added)
    last = earlier.agg(F.max("archive_id")).first()[0] or 0
    return earlier.unionByName(archive_rows(added, last))


def next_tables(cat: Catalog) -> dict[str, DataFrame]:
    """Every business table after the change feed, and the client archive with the rows it adds."""
    status_end = _written(rules.status_end_states(cat), "status-changes")
    statuses = cat.table("order_statuses", ["id", "code"]).select(F.col("id").alias("new_status_id"), F.col("code").alias("status_code"))
    status_end = status_end.join(statuses, "status_code", "left").select(
        F.col("order_id").alias("s_id"), "new_status_id", *[F.col(c).alias(f"s_{c}") for c in STAGE_TIME_COLUMNS.values()]
    )
    quotes = rules.price_deliveries(cat)
    cost = quotes.filter(F.col("outcome") == "applied").groupBy(F.col("order_id").alias("q_id")).agg(
        F.max_by("cost", F.struct("event_ts", "event_id")).alias("new_cost")
    )
    cost = _written(cost, "cost-changes")
    applied, final_lines = lines.fold_line_events(cat, lines.line_events(cat))
    applied, final_lines = _written(applied, "applied-line-events"), _written(final_lines, "line-changes")
    totals = _written(lines.totals_of_fold(cat, applied, final_lines), "total-changes").select(F.col("order_id").alias("t_id"), F.col("order_total").alias("new_total"))

    orders = cat.orders()
    joined = (
        orders.join(status_end, orders["id"] == status_end["s_id"], "left")
        .join(cost, orders["id"] == cost["q_id"], "left")
        .join(totals, orders["id"] == totals["t_id"], "left")
    )
    cols = []
    for c in orders.columns:
        if c == "status_id":
            cols.append(F.coalesce(F.col("new_status_id"), F.col(c)).alias(c))
        elif c in STAGE_TIME_COLUMNS.values():
            cols.append(F.when(F.col("s_id").isNotNull(), F.col(f"s_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "delivery_cost":
            cols.append(F.coalesce(F.col("new_cost").cast("decimal(10,2)"), F.col(c)).alias(c))
        elif c == "order_total":
            cols.append(F.coalesce(F.col("new_total").cast("decimal(10,2)"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    tables = {name: cat.table(name) for name in ("staff_roles", "order_statuses", "payment_methods", "staff", "addresses", "products", "payments", "reviews")}
    tables["delivery_orders"] = joined.select(*cols)
    tables["order_items"] = lines.items_after_line_events(cat, final_lines)
    tables["client_accounts"] = rules.clients_after_updates(cat)
    tables["clients_archive"] = grown_archive(cat, rules.archive_deactivated_clients(cat))
    return tables

"""Order-line events: inserts, quantity updates and deletes applied in order.

Events of one line (one ``item_id``) apply in (event_ts, event_id) order:

* an insert that passes the line-insert checks (known order, known product,
  quantity from 1 to what a line can hold, null meaning 1) creates the line at the product's
  current price;
* an update with such a quantity sets the quantity of an existing line;
* a delete removes an existing line;
* events naming no existing line, and failing inserts, do nothing.

Whether a line exists before an event depends only on that line's previous
inserts and deletes, so it is found with a window partitioned by the line id.
A line is one row of one order and carries only its own few events, so these
windows stay small; everything keyed by order or product is aggregated.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.operators import feed
from parcelworks.sources.tables import Catalog

MAX_QUANTITY = 32_767  # the column is a smallint

def line_events(cat: Catalog) -> DataFrame:
    """Distinct order-line events of the change feed that name a line."""
    return feed.events(cat, "order_item", ("insert", "update", "delete"), ["item_id", "order_id", "product_id", "quantity"]).filter(
        F.col("item_id").isNotNull()
    )


def fold_line_events(cat: Catalog, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply line events. Returns (applied events with the line's order, final state of every named line).

    The final state has one row per named item id: ``exists`` and, when it
    exists, its order, quantity and price.
    """
    known_orders = cat.orders_matching(events.select("order_id")).select(F.col("id").alias("known_order"))
    products = cat.table("products", ["id", "price"]).select(F.col("id").alias("pid"), F.col("price").alias("product_price"))
    ev = events.select("event_id", "event_ts", "op", "item_id", "order_id", "product_id", "quantity")
    ev = ev.join(known_orders, ev["order_id"] == known_orders["known_order"], "left").join(products, ev["product_id"] == products["pid"], "left")
    qty = F.coalesce(F.col("quantity"), F.lit(1))
    good_insert = (F.col("op") == "insert") & F.col("known_order").isNotNull() & F.col("pid").isNotNull() & qty.between(1, MAX_QUANTITY)
    ev = ev.select(
        "event_id", "event_ts", "op", "item_id", "order_id", "product_id", "quantity",
        good_insert.alias("good_insert"),
        F.col("product_price"),
        ((F.col("op") == "insert") & good_insert | (F.col("op") == "delete")).alias("moves"),
    )
    initial = cat.table("order_items").select(
        F.col("id").alias("init_item"),
        F.col("order_id").alias("init_order"),
        F.col("product_id").alias("init_product"),
        F.col("quantity").alias("init_qty"),
        F.col("price_at_order").alias("init_price"),
    )
    named = ev.select("item_id").distinct()
    initial = initial.join(named, initial["init_item"] == named["item_id"], "left_semi")
    ev = ev.join(initial, ev["item_id"] == initial["init_item"], "left")
    before = Window.partitionBy("item_id").orderBy("event_ts", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    last_move = F.last(F.when(F.col("moves"), F.struct(F.col("op").alias("op"), F.col("order_id").alias("order_id"))), ignorenulls=True).over(before)
    ev = ev.withColumn("last_move", last_move)
    exists_before = F.when(F.col("last_move").isNull(), F.col("init_item").isNotNull()).otherwise(F.col("last_move.op") == "insert")
    line_order = F.when(F.col("last_move").isNull(), F.col("init_order")).otherwise(F.col("last_move.order_id"))
    applied = (
        F.when(F.col("op") == "insert", F.col("good_insert"))
        .when(F.col("op") == "update", exists_before & F.coalesce(F.col("quantity").between(1, MAX_QUANTITY), F.lit(False)))
        .when(F.col("op") == "delete", exists_before)
        .otherwise(F.lit(False))
    )
    ev = ev.withColumn("applied", applied).withColumn(
        "line_order", F.when(F.col("op") == "insert", F.col("order_id")).otherwise(line_order)
    )
    applied_events = ev.filter("applied").select("event_id", "item_id", "op", F.col("line_order").alias("order_id"))

    key = F.struct("event_ts", "event_id")
    per_item = ev.filter("applied").groupBy("item_id").agg(
        F.max_by(
            F.struct("op", "order_id", "product_id", F.coalesce(F.col("quantity"), F.lit(1)).alias("q"), "product_price", key.alias("k")),
            F.when(F.col("moves"), key),
        ).alias("last_move"),
        F.max_by(F.struct(F.col("quantity").alias("q"), key.alias("k")), F.when(F.col("op") == "update", key)).alias("last_update"),
    )
    states = named.join(per_item, "item_id", "left").join(initial, named["item_id"] == initial["init_item"], "left")
    moved = F.col("last_move.k").isNotNull()
    update_after = F.col("last_update.k").isNotNull() & (~moved | (F.col("last_update.k") > F.col("last_move.k")))
    exists = F.when(moved, F.col("last_move.op") == "insert").otherwise(F.col("init_item").isNotNull())
    order_id = F.when(moved, F.col("last_move.order_id")).otherwise(F.col("init_order"))
    base_qty = F.when(moved, F.col("last_move.q")).otherwise(F.col("init_qty"))
    quantity = F.when(update_after, F.col("last_update.q")).otherwise(base_qty)
    price = F.when(moved, F.col("last_move.product_price")).otherwise(F.col("init_price"))
    product = F.when(moved, F.col("last_move.product_id")).otherwise(F.col("init_product"))
    final = states.select(
        "item_id",
        exists.alias("exists"),
        F.when(exists, order_id).alias("order_id"),
        F.when(exists, product).alias("product_id"),
        F.when(exists, quantity).cast("int").alias("quantity"),
        F.when(exists, price).cast("decimal(10,2)").alias("price_at_order"),
    )
    return applied_events, final


def items_after_line_events(cat: Catalog, final: DataFrame) -> DataFrame:
    """``order_items`` with the named lines replaced by their final state (removed ones dropped)."""
    items = cat.table("order_items")
    untouched = items.join(final.select(F.col("item_id").alias("named")), items["id"] == F.col("named"), "left_anti")
    changed = final.filter("exists").select(
        F.col("item_id").alias("id"),
        F.col("quantity").cast("smallint").alias("quantity"),
        "price_at_order",
        "order_id",
        "product_id",
    )
    return untouched.unionByName(changed)


def totals_after_line_events(cat: Catalog, events: DataFrame) -> DataFrame:
    """Per order of ``delivery_orders`` touched by an applied line event: goods total of its final lines."""
    applied, final = fold_line_events(cat, events)
    return totals_of_fold(cat, applied, final)


def totals_of_fold(cat: Catalog, applied: DataFrame, final: DataFrame) -> DataFrame:
    """Goods totals of the orders touched by the applied events of a :func:`fold_line_events` result."""
    touched = applied.select(F.col("order_id").alias("t_order")).filter(F.col("t_order").isNotNull()).distinct()
    known = cat.orders_matching(touched).select(F.col("id").alias("known_order"))
    touched = touched.join(known, touched["t_order"] == known["known_order"], "left_semi")
    items = cat.table("order_items", ["id", "order_id", "quantity", "price_at_order"])
    kept = items.join(final.select(F.col("item_id").alias("named")), items["id"] == F.col("named"), "left_anti").select(
        "order_id", F.col("quantity").cast("int").alias("quantity"), "price_at_order"
    )
    lines = kept.unionByName(final.filter("exists").select("order_id", "quantity", "price_at_order"))
    lines = lines.join(touched, lines["order_id"] == touched["t_order"], "left_semi")
    sums = lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("price_at_order")).alias("s"))
    return touched.join(sums, touched["t_order"] == sums["order_id"], "left").select(
        F.col("t_order").alias("order_id"), F.coalesce(F.col("s"), F.lit(Decimal("0.00"))).cast("decimal(20,2)").alias("order_total")
    )

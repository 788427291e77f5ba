"""Reports and counters over the order tables.

Every report aggregates before it joins: the fact table (orders, lines,
payments, reviews) is reduced to one row per group with partial (map-side)
aggregation, and only then meets the lookup or dimension table. Lookups are
resolved by code or name, never by id value. Hot keys (one client or courier
holding a large share of the orders) are absorbed by the partial aggregation,
so no single task receives a hot group's raw rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.times import utc_literal
from parcelworks.functions.numeric import ratio_half_up
from parcelworks.schema import (
    STATUS_ASSIGNED,
    STATUS_CANCELLED,
    STATUS_CREATED,
    STATUS_DELIVERED,
    STATUS_DISPATCHED,
)
from parcelworks.sources.tables import Catalog


def _day_bounds(as_of: datetime) -> tuple[datetime, datetime]:
    start = datetime(as_of.year, as_of.month, as_of.day)
    return start, start + timedelta(days=1)


def dashboard_kpis(cat: Catalog, as_of: datetime) -> DataFrame:
    """One row: all orders, orders in status created, working couriers, orders of as_of's UTC day.

    Orders and staff are each reduced to one partial row, the two rows are
    stacked and summed, so the result is exactly one row even on empty input.
    """
    day_start, day_end = _day_bounds(as_of)
    orders = cat.orders("status_id", "created_at")
    created = cat.lookup_ids("order_statuses", "code", [STATUS_CREATED]).withColumnRenamed("id", "created_id")
    order_part = (
        orders.join(created, orders["status_id"] == created["created_id"], "left")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count("created_id").alias("pending_orders"),
            F.count_if((F.col("created_at") >= utc_literal(day_start)) & (F.col("created_at") < utc_literal(day_end))).alias("today_orders"),
        )
        .withColumn("active_couriers", F.lit(0).cast("bigint"))
    )
    courier_part = cat.couriers(working_only=True).agg(F.count(F.lit(1)).alias("active_couriers"))
    courier_part = courier_part.select(
        F.lit(0).cast("bigint").alias("total_orders"),
        F.lit(0).cast("bigint").alias("pending_orders"),
        F.lit(0).cast("bigint").alias("today_orders"),
        "active_couriers",
    )
    both = order_part.unionByName(courier_part)
    return both.agg(*[F.sum(c).cast("bigint").alias(c) for c in ("total_orders", "pending_orders", "active_couriers", "today_orders")])


def courier_stats(cat: Catalog, as_of: datetime, days: int = 30) -> DataFrame:
    """Per courier: orders created since ``as_of - days`` (any status) and their delivery-cost sum.

    The window filter reaches the Parquet scan; couriers without orders in the
    window are absent. Ordered by count descending, then courier id.
    """
    since = as_of - timedelta(days=days)
    orders = cat.table("delivery_orders", ["id", "courier_id", "created_at", "delivery_cost"]).filter(
        F.col("created_at") >= utc_literal(since)
    )
    orders = cat.drop_copies(orders)
    per_courier = orders.filter(F.col("courier_id").isNotNull()).groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        F.sum("delivery_cost").cast("decimal(20,2)").alias("total_earnings"),
    )
    couriers = cat.couriers("full_name")
    return (
        per_courier.join(couriers, per_courier["courier_id"] == couriers["id"])
        .select("courier_id", F.col("full_name").alias("courier_name"), "total_deliveries", "total_earnings")
        .orderBy(F.desc("total_deliveries"), "courier_id")
    )


def status_stats(cat: Catalog) -> DataFrame:
    """Orders per status, statuses without orders included (0), in display order."""
    counts = cat.orders("status_id").groupBy("status_id").agg(F.count(F.lit(1)).alias("n"))
    statuses = cat.table("order_statuses")
    return (
        statuses.join(counts, statuses["id"] == counts["status_id"], "left")
        .select(
            statuses["id"].alias("status_id"),
            "code",
            "name",
            "sort_order",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("order_count"),
        )
        .orderBy("sort_order", "status_id")
    )


def payment_stats(cat: Catalog) -> DataFrame:
    """Payment count and amount per payment method, whatever the payment status; unused methods get 0."""
    sums = cat.table("payments", ["payment_method_id", "amount"]).groupBy("payment_method_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")
    )
    methods = cat.table("payment_methods", ["id", "code", "name"])
    return (
        methods.join(sums, methods["id"] == sums["payment_method_id"], "left")
        .select(
            methods["id"].alias("method_id"),
            "code",
            "name",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("payment_count"),
            F.coalesce(F.col("s"), F.lit(Decimal("0.00"))).cast("decimal(20,2)").alias("total_amount"),
        )
        .orderBy("method_id")
    )


def courier_report(cat: Catalog, start: date, end: date) -> DataFrame:
    """Per courier, delivered orders with ``start 00:00 <= delivered_at <= end 00:00``.

    Count, mean assignment-to-delivery seconds (orders without an assignment
    time skipped), delivery-cost sum, and the percent delivered within two
    hours of creation, rounded half-up exactly.
    """
    lo = datetime(start.year, start.month, start.day)
    hi = datetime(end.year, end.month, end.day)
    orders = cat.table(
        "delivery_orders",
        ["id", "status_id", "courier_id", "created_at", "courier_assigned_at", "delivered_at", "delivery_cost"],
    ).filter((F.col("delivered_at") >= utc_literal(lo)) & (F.col("delivered_at") <= utc_literal(hi)) & F.col("courier_id").isNotNull())
    delivered = cat.lookup_ids("order_statuses", "code", [STATUS_DELIVERED])
    orders = orders.join(delivered, orders["status_id"] == delivered["id"], "left_semi")
    orders = cat.drop_copies(orders)
    seconds = (F.unix_micros(F.col("delivered_at")) - F.unix_micros(F.col("courier_assigned_at"))) / F.lit(1_000_000.0)
    on_time = F.col("delivered_at") <= F.col("created_at") + F.expr("INTERVAL 2 HOURS")
    per_courier = orders.groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        F.avg(seconds).alias("avg_delivery_seconds"),
        F.sum("delivery_cost").cast("decimal(20,2)").alias("total_earnings"),
        F.count_if(on_time).alias("on_time"),
    )
    couriers = cat.couriers("full_name")
    return (
        per_courier.join(couriers, per_courier["courier_id"] == couriers["id"])
        .select(
            "courier_id",
            F.col("full_name").alias("courier_name"),
            "total_deliveries",
            F.col("avg_delivery_seconds").cast("double"),
            "total_earnings",
            ratio_half_up(F.col("on_time") * 100, F.col("total_deliveries"), 2, precision=5).alias("success_rate"),
        )
        .orderBy(F.desc("total_deliveries"), "courier_id")
    )


def client_rating(cat: Catalog, as_of: datetime) -> DataFrame:
    """Loyalty rating of every client.

    ``least(0.3 * Y + 1.2 * R + 0.5 * M, 10)`` rounded half-up to 2 places,
    with Y / M the orders since one calendar year / month before ``as_of`` and
    R the all-time mean review rating of the client's orders, itself rounded
    to 2 places first (5.00 without reviews).

    Reviews are summed per order, joined to the distinct orders on the order id
    (both sides already partitioned by it), and then summed per client with a
    partial aggregation, which absorbs a client holding many orders.
    """
    asof = utc_literal(as_of)
    year_ago = asof - F.expr("INTERVAL 1 YEAR")
    month_ago = asof - F.expr("INTERVAL 1 MONTH")
    orders = cat.orders("client_id", "created_at")
    per_order_reviews = cat.table("reviews", ["order_id", "rating"]).groupBy("order_id").agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_n")
    )
    per_client = (
        orders.join(per_order_reviews, orders["id"] == per_order_reviews["order_id"], "left")
        .groupBy("client_id")
        .agg(
            F.count_if(F.col("created_at") >= year_ago).alias("y"),
            F.count_if(F.col("created_at") >= month_ago).alias("m"),
            F.sum("rating_sum").alias("rs"),
            F.sum("rating_n").alias("rn"),
        )
    )
    clients = cat.table("client_accounts", ["id"])
    joined = clients.join(per_client, clients["id"] == per_client["client_id"], "left")
    y = F.coalesce(F.col("y"), F.lit(0)).cast("bigint")
    m = F.coalesce(F.col("m"), F.lit(0)).cast("bigint")
    r = F.coalesce(ratio_half_up(F.col("rs"), F.col("rn"), 2, precision=4), F.lit(Decimal("5.00")).cast("decimal(4,2)"))
    score = F.lit(Decimal("0.3")) * y.cast("decimal(20,0)") + F.lit(Decimal("1.2")) * r + F.lit(Decimal("0.5")) * m.cast("decimal(20,0)")
    rating = F.round(F.least(score, F.lit(Decimal("10.00"))), 2).cast("decimal(4,2)")
    return joined.select(
        clients["id"].alias("client_id"),
        y.alias("orders_last_year"),
        m.alias("orders_last_month"),
        r.cast("decimal(4,2)").alias("avg_review"),
        rating.alias("rating"),
    )


def courier_load(cat: Catalog) -> DataFrame:
    """Working couriers with their number of assigned or dispatched orders (0 when idle)."""
    active = cat.lookup_ids("order_statuses", "code", [STATUS_ASSIGNED, STATUS_DISPATCHED])
    orders = cat.table("delivery_orders", ["id", "status_id", "courier_id"]).filter(F.col("courier_id").isNotNull())
    orders = orders.join(active, orders["status_id"] == active["id"], "left_semi")
    orders = cat.drop_copies(orders)
    loads = orders.groupBy("courier_id").agg(F.count(F.lit(1)).alias("n"))
    couriers = cat.couriers("hire_date", working_only=True)
    return couriers.join(loads, couriers["id"] == loads["courier_id"], "left").select(
        couriers["id"].alias("courier_id"),
        "hire_date",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("load"),
    )


def least_loaded_courier(cat: Catalog) -> DataFrame:
    """The courier dispatch picks: smallest load, then earliest hire date, then smallest id."""
    return courier_load(cat).orderBy("load", "hire_date", "courier_id").limit(1)


def open_order_counts(cat: Catalog, couriers: DataFrame | None = None) -> DataFrame:
    """Per courier id on orders: orders not delivered or cancelled (unknown statuses count as open).

    With ``couriers`` (a one-column DataFrame of staff ids) only their orders are read.
    """
    closed = cat.lookup_ids("order_statuses", "code", [STATUS_DELIVERED, STATUS_CANCELLED])
    orders = cat.table("delivery_orders", ["id", "status_id", "courier_id"]).filter(F.col("courier_id").isNotNull())
    if couriers is not None:
        wanted = couriers.select(F.col(couriers.columns[0]).alias("_c")).distinct()
        orders = orders.join(wanted, orders["courier_id"] == wanted["_c"], "left_semi")
    orders = orders.join(closed, orders["status_id"] == closed["id"], "left_anti")
    orders = cat.drop_copies(orders)
    return orders.groupBy("courier_id").agg(F.count(F.lit(1)).alias("open_orders"))


def courier_open_orders(cat: Catalog) -> DataFrame:
    """Per courier (any staff status), orders not delivered or cancelled; unknown statuses count as open."""
    counts = open_order_counts(cat)
    couriers = cat.couriers()
    return couriers.join(counts, couriers["id"] == counts["courier_id"], "left").select(
        couriers["id"].alias("courier_id"), F.coalesce(F.col("open_orders"), F.lit(0)).cast("bigint").alias("open_orders")
    )


def client_lifetime_totals(cat: Catalog, only: DataFrame | None = None) -> DataFrame:
    """Per client: lifetime order count and spend (goods plus delivery), every status; 0 without orders.

    With ``only`` (a one-column DataFrame of client ids) just those clients'
    orders are read and only they are reported.
    """
    if only is None:
        orders = cat.orders("client_id", "order_total", "delivery_cost")
        clients = cat.table("client_accounts", ["id"])
    else:
        orders = cat.orders_matching(only, ["client_id", "order_total", "delivery_cost"], on="client_id")
        wanted = only.select(F.col(only.columns[0]).alias("_c")).distinct()
        clients = cat.table("client_accounts", ["id"]).join(wanted, F.col("id") == F.col("_c"), "left_semi")
    sums = orders.groupBy("client_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("order_total") + F.col("delivery_cost")).alias("s"))
    return clients.join(sums, clients["id"] == sums["client_id"], "left").select(
        clients["id"].alias("client_id"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("s"), F.lit(Decimal("0.00"))).cast("decimal(20,2)").alias("total_spent"),
    )


def line_sums(cat: Catalog, items: DataFrame | None = None) -> DataFrame:
    """Per order id of the lines: number of lines and goods sum at the stored line price."""
    lines = items if items is not None else cat.table("order_items", ["order_id", "quantity", "price_at_order"])
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("quantity") * F.col("price_at_order")).alias("items_sum"),
    )


def order_totals(cat: Catalog, items: DataFrame | None = None) -> DataFrame:
    """Every distinct order with its line count and goods total (0.00 without lines).

    Lines are summed per order first; the join then meets the distinct order
    ids on the same key, so both sides arrive partitioned by order id.
    """
    ids = cat.order_ids()
    sums = line_sums(cat, items)
    return ids.join(sums, ids["id"] == sums["order_id"], "left").select(
        ids["id"].alias("order_id"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce(F.col("items_sum"), F.lit(Decimal("0.00"))).cast("decimal(20,2)").alias("items_total"),
    )


def facet_counts(cat: Catalog) -> DataFrame:
    """Order-list sidebar counts: orders per status, per payment method and per courier.

    One pass: each order contributes one (facet, value) row per facet, then a
    single aggregation counts them; labels are joined to the small result.
    Orders without a courier form the courier row with a null value.
    """
    orders = cat.orders("status_id", "payment_method_id", "courier_id")
    facets = orders.select(
        F.explode(
            F.array(
                F.struct(F.lit("status").alias("facet"), F.col("status_id").alias("value_id")),
                F.struct(F.lit("payment_method").alias("facet"), F.col("payment_method_id").alias("value_id")),
                F.struct(F.lit("courier").alias("facet"), F.col("courier_id").alias("value_id")),
            )
        ).alias("f")
    ).select("f.facet", "f.value_id")
    counts = facets.groupBy("facet", "value_id").agg(F.count(F.lit(1)).alias("n"))
    labels = (
        cat.table("order_statuses", ["id", "name"]).select(F.lit("status").alias("l_facet"), F.col("id").alias("l_id"), F.col("name").alias("label"))
        .unionByName(
            cat.table("payment_methods", ["id", "name"]).select(F.lit("payment_method").alias("l_facet"), F.col("id").alias("l_id"), F.col("name").alias("label"))
        )
        .unionByName(
            cat.table("staff", ["id", "full_name"]).select(F.lit("courier").alias("l_facet"), F.col("id").alias("l_id"), F.col("full_name").alias("label"))
        )
    )
    cond = (counts["facet"] == labels["l_facet"]) & (counts["value_id"] == labels["l_id"])
    return counts.join(labels, cond, "left").select("facet", "value_id", "label", F.col("n").cast("bigint").alias("n"))


def date_drilldown(cat: Catalog, year: int | None = None, month: int | None = None) -> DataFrame:
    """Years, months and days of order creation (UTC) that hold orders, with order counts.

    Orders are counted per day first; months and years are rolled up from the
    small per-day result. With ``year`` (and ``month``) only that year's (or
    month's) orders are read, through a creation-time range on the scan.
    """
    orders = cat.table("delivery_orders", ["id", "created_at"])
    if year is not None:
        lo = datetime(year, month or 1, 1)
        hi = datetime(year + 1, 1, 1) if month is None else (datetime(year + 1, 1, 1) if month == 12 else datetime(year, month + 1, 1))
        orders = orders.filter((F.col("created_at") >= utc_literal(lo)) & (F.col("created_at") < utc_literal(hi)))
    per_day = cat.drop_copies(orders).groupBy(F.to_date("created_at").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    levels = per_day.select(
        "n",
        F.explode(
            F.array(
                F.struct(F.lit("year").alias("level"), F.trunc("d", "year").alias("period")),
                F.struct(F.lit("month").alias("level"), F.trunc("d", "month").alias("period")),
                F.struct(F.lit("day").alias("level"), F.col("d").alias("period")),
            )
        ).alias("p"),
    )
    return levels.groupBy(F.col("p.level").alias("level"), F.col("p.period").alias("period")).agg(
        F.sum("n").cast("bigint").alias("order_count")
    )

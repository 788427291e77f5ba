"""Reports for running the business: debts, sales, backlog and delivery prices.

Facts are summed per order, or per order and product, before anything larger is
grouped, so neither the corporate client nor the best seller gathers in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.functions.pricing import BASE_FARE, FREE_KG, PER_EXTRA_KG, PER_KM
from parcelworks.operators.integrity import stripped
from parcelworks.schema import STAGE_TIME_COLUMNS, STATUS_CANCELLED, STATUS_CREATED, STATUS_DELIVERED
from parcelworks.sources.tables import Catalog

STATUS_RETURNED = "returned"
EARTH_RADIUS_KM = 6371.0


def _orders_by_status(cat: Catalog, codes: list[str], columns: list[str], how: str) -> DataFrame:
    """Distinct orders whose status code is (``left_semi``) or is not (``left_anti``) among ``codes``."""
    statuses = cat.lookup_ids("order_statuses", "code", codes).select(F.col("id").alias("listed"))
    return cat.orders("status_id", *columns).join(statuses, F.col("status_id") == F.col("listed"), how)


def client_debts(cat: Catalog) -> DataFrame:
    """Per client that owes money for delivered orders: number of such orders, their sum, and the oldest.

    An order with a refunded payment is settled, and what one order was overpaid settles no other.
    """
    status = F.lower(stripped(F.col("status")))
    payments = cat.table("payments", ["order_id", "status", "amount"]).groupBy("order_id").agg(
        F.sum(F.when(status == "paid", F.col("amount"))).alias("paid"), F.count_if(status == "refunded").alias("refunds")
    )
    orders = _orders_by_status(cat, [STATUS_DELIVERED], ["client_id", "created_at", "order_total", "delivery_cost"], "left_semi")
    due = F.col("order_total") + F.col("delivery_cost") - F.coalesce("paid", F.lit(Decimal("0.00")))
    owed = orders.join(payments, orders["id"] == payments["order_id"], "left").withColumn("due", due)
    owed = owed.filter((F.col("due") > 0) & (F.coalesce("refunds", F.lit(0)) == 0))
    return owed.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("orders_owed"), F.sum("due").cast("decimal(20,2)").alias("amount_owed"), F.min("created_at").alias("oldest_order_at")
    )


def product_sales(cat: Catalog) -> DataFrame:
    """Per product and month of the order: orders, units and revenue at the prices paid; cancelled and returned orders don't count."""
    orders = _orders_by_status(cat, [STATUS_CANCELLED, STATUS_RETURNED], ["created_at"], "left_anti")
    orders = orders.select(F.col("id").alias("sold_in"), F.trunc("created_at", "month").alias("month"))
    products = cat.table("products", ["id"]).select(F.col("id").alias("sold"))
    lines = cat.table("order_items", ["order_id", "product_id", "quantity", "price_at_order"])
    per_order = lines.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("price_at_order")).alias("revenue")
    )
    sold = per_order.join(orders, F.col("order_id") == F.col("sold_in")).join(products, F.col("product_id") == F.col("sold"), "left_semi")
    return sold.groupBy("product_id", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")
    )


def order_backlog(cat: Catalog) -> DataFrame:
    """How many orders waited in each stage at the end of every day, from the first order's day to the last's.

    An order enters a stage's count on one day and leaves it on another. Both are
    summed per day and then added up over the calendar, so only the calendar is ever sorted.
    """
    stages = {STATUS_CREATED: "created_at"} | {code: c for code, c in STAGE_TIME_COLUMNS.items() if code != STATUS_DELIVERED}
    orders = _orders_by_status(cat, [STATUS_CANCELLED, STATUS_RETURNED], ["created_at", *STAGE_TIME_COLUMNS.values()], "left_anti")
    delivered = cat.lookup_ids("order_statuses", "code", [STATUS_DELIVERED]).select(F.col("id").alias("delivered"))
    orders = orders.join(delivered, F.col("status_id") == F.col("delivered"), "left")
    orders = orders.filter(F.col("delivered").isNull() | F.col("delivered_at").isNotNull())

    def earliest(columns: list[str]) -> Column:
        days = [F.to_date(c) for c in columns]
        return F.least(*days) if len(days) > 1 else days[0]

    # A stage ends as soon as any later one is reached, whether or not the times run in order.
    columns, changes = list(stages.values()), []
    for i, stage in enumerate(stages):
        start = F.greatest(F.to_date("created_at"), earliest(columns[i:]))
        start = F.when(earliest(columns[i:]).isNotNull(), start)
        end = earliest([*columns[i + 1 :], "delivered_at"])
        counted = start.isNotNull() & (end.isNull() | (start < end))
        changes += [F.when(counted, F.struct(F.lit(stage).alias("stage"), day.alias("day"), F.lit(n).alias("n"))) for day, n in ((start, 1), (end, -1))]
    changed = orders.select(F.explode(F.array_compact(F.array(*changes))).alias("c")).groupBy("c.stage", "c.day").agg(F.sum("c.n").alias("n"))
    changed = changed.select(F.col("stage").alias("c_stage"), F.col("day").alias("c_day"), "n")
    span = orders.agg(F.to_date(F.min("created_at")).alias("first"), F.to_date(F.max("created_at")).alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day")).select("day", F.explode(F.array(*map(F.lit, stages))).alias("stage"))
    so_far = Window.partitionBy("stage").orderBy("day")
    return calendar.join(changed, (F.col("day") == F.col("c_day")) & (F.col("stage") == F.col("c_stage")), "left").select(
        "day", "stage", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("orders")
    )


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two places, given in degrees, on a spherical earth."""
    lat1, lon1, lat2, lon2 = (F.radians(c.cast("double")) for c in (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((lat2 - lat1) / 2), F.lit(2.0)) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), F.lit(2.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def delivery_price_audit(cat: Catalog) -> DataFrame:
    """Per order between two located addresses: the price by real distance and weight, and what was charged."""
    lines = cat.table("order_items", ["order_id", "product_id", "quantity"])
    products = cat.table("products", ["id", "weight_kg"]).select(F.col("id").alias("weighed"), "weight_kg")
    weights = lines.join(products, F.col("product_id") == F.col("weighed")).groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("weight_kg")).alias("kg"))
    orders = cat.orders("pickup_address_id", "delivery_address_id", "delivery_cost").join(weights, F.col("id") == F.col("order_id"), "left").drop("order_id")
    located = cat.table("addresses", ["id", "latitude", "longitude"]).filter("latitude <> 0 and longitude <> 0")
    for end in ("pickup", "delivery"):
        place = located.select(F.col("id").alias(f"{end}_place"), F.col("latitude").alias(f"{end}_lat"), F.col("longitude").alias(f"{end}_lon"))
        orders = orders.join(place, F.col(f"{end}_address_id") == F.col(f"{end}_place"))
    km = great_circle_km(*[F.col(c) for c in ("pickup_lat", "pickup_lon", "delivery_lat", "delivery_lon")])
    kg = F.coalesce("kg", F.lit(Decimal("0.00"))).cast("decimal(20,2)")
    fare, per_km, per_kg, free_kg = (F.lit(float(x)) for x in (BASE_FARE, PER_KM, PER_EXTRA_KG, FREE_KG))
    priced = orders.select(F.col("id").alias("order_id"), km.alias("distance_km"), kg.alias("weight_kg"), F.col("delivery_cost").alias("charged_cost"))
    extra_kg = F.greatest(F.col("weight_kg").cast("double") - free_kg, F.lit(0.0))
    priced = priced.withColumn("expected_cost", fare + per_km * F.col("distance_km") + per_kg * extra_kg)
    return priced.select(
        "order_id", "distance_km", "weight_kg", "expected_cost", "charged_cost", (F.col("charged_cost").cast("double") - F.col("expected_cost")).alias("difference")
    )

"""The change-feed streams.

* ``split_change_feed`` drops redelivered events and routes valid events to one
  output per topic and malformed ones to a quarantine.
* ``stream_order_status``, ``stream_order_totals`` and ``stream_client_archive``
  keep order statuses, order goods totals and the client archive current.

These three keep one state per key in Spark's state store: the stored row, which
enters in the first micro-batch, and the set of the key's distinct requests. A later
micro-batch reads the state of its own keys and no earlier event. A set makes
redeliveries harmless, and the requests are folded in (event_ts, event_id) order, so a
late one lands in its place. An order, a line or an account has few requests in its
life, which keeps each state small.

Order totals take two such streams. The first keeps lines and writes every version
of a line; the second reads these and keeps orders. Stored tables are read again in
two places only: line inserts look up their order's id and product's price, and
archived clients their orders.

The splitter stores the events it has accepted as files (``events``) and recognises
redelivered ones by ``event_id`` among those of the same event-time range, which
Parquet statistics narrow down.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelworks.functions.status import can_transition
from parcelworks.operators import feed
from parcelworks.operators.lines import MAX_QUANTITY
from parcelworks.operators.reports import client_lifetime_totals
from parcelworks.schema import CLIENT_INACTIVE, DEACTIVATION_REASON, SCHEMAS, STAGE_TIME_COLUMNS
from parcelworks.sources.tables import Catalog, drop_copies
from parcelworks.streaming.runner import BATCH, latest_per_key, read_output, stored_rows, write_batch_output

FEED = SCHEMAS["change_feed"]
EVENTS = "events"
ROWS = "rows"
LINES = "lines"


def _new_events(spark: SparkSession, batch: DataFrame, sink: str, batch_id: int) -> DataFrame:
    """Events of ``batch`` not stored by an earlier micro-batch, one row per event id."""
    batch = drop_copies(batch, "event_id")
    bounds = batch.agg(F.min("event_ts").alias("lo"), F.max("event_ts").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return batch.limit(0)
    seen = read_output(spark, sink, EVENTS, FEED, before=batch_id).filter(
        (F.col("event_ts") >= F.lit(bounds["lo"])) & (F.col("event_ts") <= F.lit(bounds["hi"]))
    )
    return batch.join(seen.select("event_id"), "event_id", "left_anti")


@dataclass
class StateStream:
    """A stream that writes the new rows of each key whose state a micro-batch changed."""

    spark: SparkSession
    sink: str
    key: str
    required: str  # a column that is null where a key has no rows

    def result(self, schema: StructType) -> DataFrame:
        touched = read_output(self.spark, self.sink, ROWS, StructType([schema[self.key]]))
        rows = read_output(self.spark, self.sink, ROWS, schema)
        return latest_per_key(rows, touched, self.key).filter(F.col(self.required).isNotNull()).select(*schema.fieldNames())


def _state_per_key(stored: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """``key``, its ``stored`` row or null, and its distinct ``requests``.

    Both streams hold the key and one struct, named ``stored`` and ``request``.
    """
    nothing = [F.lit(None).cast(df.schema[c].dataType).alias(c) for df, c in ((stored, "stored"), (requests, "request"))]
    both = stored.select(key, "stored", nothing[1]).unionByName(requests.select(key, nothing[0], "request"))
    return both.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max("stored").alias("stored"), F.collect_set("request").alias("requests"))


REQUESTED = "stored is not null and size(requests) > 0"


# ------------------------------------------------------------------ split

def split_process(spark: SparkSession, sink: str):
    """``foreachBatch`` function of the feed splitter."""

    def process(batch: DataFrame, batch_id: int) -> None:
        new = _new_events(spark, batch, sink, batch_id)
        write_batch_output(new, sink, EVENTS, batch_id)
        classified = feed.classify(spark.read.parquet(f"{sink}/{EVENTS}/{BATCH}={batch_id}"))
        valid = classified.filter("valid").drop("valid", "reason")
        valid.write.mode("overwrite").partitionBy("topic").parquet(f"{sink}/valid/{BATCH}={batch_id}")
        write_batch_output(classified.filter(~F.col("valid")).drop("valid"), sink, "quarantine", batch_id)

    return process


def split_result(spark: SparkSession, sink: str) -> DataFrame:
    """Routing of every distinct event: topic, valid, reason."""
    events = read_output(spark, sink, EVENTS, FEED)
    return feed.classify(events).select("event_id", "topic", "valid", "reason")


def topic_output(spark: SparkSession, sink: str, topic: str) -> DataFrame:
    """The valid events routed to ``topic``."""
    return spark.read.option("basePath", f"{sink}/valid").parquet(f"{sink}/valid/{BATCH}=*/topic={topic}")


# ------------------------------------------------------------------ order status

def order_states(cat: Catalog, feed_stream: DataFrame) -> DataFrame:
    """Status and stage times of every order whose requests a micro-batch adds to."""
    times = list(STAGE_TIME_COLUMNS.values())
    codes = cat.table("order_statuses", ["id", "code"]).select(F.col("id").alias("status_id"), F.col("code").alias("status_code"))
    orders = stored_rows(cat, "delivery_orders", ["id", "status_id", *times]).join(codes, "status_id", "left")
    orders = orders.select(F.col("id").alias("order_id"), F.struct("status_code", *times).alias("stored"))
    requests = feed_stream.filter((F.col("topic") == "order_status") & (F.col("op") == "update"))
    requests = requests.select("order_id", F.struct("event_ts", "event_id", "new_status").alias("request"))

    def after(now: Column, request: Column) -> Column:
        allowed = can_transition(now["status_code"], request["new_status"])
        status = F.when(allowed, request["new_status"]).otherwise(now["status_code"])
        stamped = [
            F.when(allowed & (request["new_status"] == code) & now[c].isNull(), request["event_ts"]).otherwise(now[c]).alias(c)
            for code, c in STAGE_TIME_COLUMNS.items()
        ]
        return F.struct(status.alias("status_code"), *stamped)

    state = _state_per_key(orders, requests, "order_id").filter(REQUESTED)
    return state.select("order_id", F.aggregate(F.array_sort("requests"), F.col("stored"), after).alias("now")).select("order_id", "now.*")


def order_process(spark: SparkSession, sink: str):
    """``foreachBatch`` function writing the orders that :func:`order_states` or :func:`order_totals` updates."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(batch, sink, ROWS, batch_id)

    return StateStream(spark, sink, "order_id", "order_id"), process


# ------------------------------------------------------------------ order totals


AMOUNT = "decimal(20,2)"


def line_versions(cat: Catalog, feed_stream: DataFrame) -> DataFrame:
    """For every line a micro-batch adds or changes and each order it ever belonged to: its amount there now.

    ``applied`` says whether any event changed the line while it was in that order.
    """
    stored = stored_rows(cat, "order_items", ["id", "order_id", "quantity", "price_at_order"])
    line = F.struct("order_id", F.col("quantity").cast("int").alias("quantity"), F.col("price_at_order").alias("price"))
    stored = stored.select(F.col("id").alias("item_id"), line.alias("stored"))
    events = feed_stream.filter(F.col("topic") == "order_item")
    good = F.coalesce("quantity", F.lit(1)).between(1, MAX_QUANTITY)
    # Inserts that name an unknown order or product do nothing, so they drop out here.
    orders = cat.table("delivery_orders", ["id"]).select(F.col("id").alias("order_id"))
    products = cat.table("products", ["id", "price"]).select(F.col("id").alias("product_id"), "price")
    inserts = events.filter((F.col("op") == "insert") & good).join(orders, "order_id").join(products, "product_id")
    changes = events.filter((F.col("op") == "delete") | ((F.col("op") == "update") & F.col("quantity").isNotNull() & good))
    changes = changes.withColumn("price", F.lit(None).cast(inserts.schema["price"].dataType))
    event = F.struct("event_ts", "event_id", "op", "order_id", "quantity", "price").alias("request")
    state = _state_per_key(stored, inserts.select("item_id", event).unionByName(changes.select("item_id", event)), "item_id")

    def after(now: Column, e: Column) -> Column:
        insert, exists = e["op"] == "insert", now["order_id"].isNotNull()
        order = F.when(insert, e["order_id"]).otherwise(now["order_id"])
        quantity = F.when(insert, F.coalesce(e["quantity"], F.lit(1))).when(e["op"] == "update", e["quantity"]).otherwise(now["quantity"])
        changed = F.when(insert | exists, F.array_union(now["changed"], F.array(order))).otherwise(now["changed"])
        return F.struct(
            F.when(e["op"] != "delete", order).alias("order_id"),
            quantity.alias("quantity"),
            F.when(insert, e["price"]).otherwise(now["price"]).alias("price"),
            changed.alias("changed"),
        )

    start = F.struct("stored.order_id", "stored.quantity", "stored.price", F.array().cast("array<bigint>").alias("changed"))
    homes = F.concat(F.array("stored.order_id"), F.transform(F.filter("requests", lambda e: e["op"] == "insert"), lambda e: e["order_id"]))
    state = state.select("item_id", F.aggregate(F.array_sort("requests"), start, after).alias("now"), F.array_distinct(F.array_compact(homes)).alias("homes"))
    amount = F.when(F.col("now.order_id") == F.col("order_id"), F.col("now.quantity") * F.col("now.price")).cast(AMOUNT)
    return state.select("item_id", "now", F.explode("homes").alias("order_id")).select(
        "order_id", "item_id", F.coalesce(amount, F.lit(0).cast(AMOUNT)).alias("amount"), F.array_contains("now.changed", F.col("order_id")).alias("applied")
    )


def line_process(sink: str):
    """``foreachBatch`` function writing the line versions that :func:`order_totals` reads."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(batch.withColumn("version", F.lit(batch_id).cast("bigint")), sink, LINES, batch_id)

    return process


def order_totals(cat: Catalog, sink: str) -> DataFrame:
    """Goods total of every order with an applied line event, from the line versions under ``sink``."""
    schema = f"order_id bigint, item_id bigint, amount {AMOUNT}, applied boolean, version bigint"
    versions = cat.spark.readStream.schema(schema).parquet(f"{sink}/{LINES}")
    orders = stored_rows(cat, "delivery_orders", ["id"]).select(F.col("id").alias("order_id"), F.struct(F.lit(True).alias("known")).alias("stored"))
    lines = versions.select("order_id", F.struct("item_id", "version", "amount", "applied").alias("request"))
    state = _state_per_key(orders, lines, "order_id").filter(REQUESTED).withColumn("lines", F.array_sort("requests"))
    following = F.slice("lines", 2, F.size("lines"))
    latest = F.filter("lines", lambda x, i: ~F.get(following, i)["item_id"].eqNullSafe(x["item_id"]))
    state = state.select("order_id", latest.alias("lines")).filter(F.exists("lines", lambda x: x["applied"]))
    total = F.aggregate("lines", F.lit(0).cast(AMOUNT), lambda total, x: (total + x["amount"]).cast(AMOUNT))
    return state.select("order_id", total.alias("order_total"))


# ------------------------------------------------------------------ client archive


DETAILS = ("full_name", "email", "phone")


def client_deactivations(cat: Catalog, feed_stream: DataFrame) -> DataFrame:
    """For every client whose updates a micro-batch adds to, the details held before each move to inactive."""
    clients = stored_rows(cat, "client_accounts", ["id", *DETAILS, "registration_date", "status"])
    clients = clients.select(F.col("id").alias("client_id"), F.struct("status", *DETAILS, "registration_date").alias("stored"))
    updates = feed_stream.filter((F.col("topic") == "client") & (F.col("op") == "update"))
    image = F.struct(F.col("new_status").alias("status"), *DETAILS)
    updates = updates.select("client_id", F.struct("event_ts", "event_id", image.alias("image")).alias("request"))
    state = _state_per_key(clients, updates, "client_id").filter(REQUESTED).withColumn("requests", F.array_sort("requests"))
    first = F.struct(*[F.col(f"stored.{c}").alias(c) for c in ("status", *DETAILS)])
    before = F.concat(F.array(first), F.transform("requests", lambda r: r["image"]))
    moves = F.transform(
        "requests",
        lambda r, i: F.struct(r["event_ts"].alias("event_ts"), r["event_id"].alias("event_id"), r["image"]["status"].alias("to"), F.get(before, i).alias("old")),
    )
    inactive = F.lit(CLIENT_INACTIVE)
    moves = F.filter(moves, lambda m: m["to"].eqNullSafe(inactive) & ~m["old"]["status"].eqNullSafe(inactive))
    return state.select("client_id", "stored.registration_date", moves.alias("moves"))


def archive_process(spark: SparkSession, cat: Catalog, sink: str):
    """``foreachBatch`` function writing archive rows for what :func:`client_deactivations` updates.

    A client without a deactivation gets one row without an event, which replaces
    what earlier micro-batches wrote before a late update arrived.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        each = batch.select("client_id", "registration_date", F.explode_outer("moves").alias("m"))
        write_batch_output(each, sink, "moves", batch_id)
        each = spark.read.schema(each.schema).parquet(f"{sink}/moves/{BATCH}={batch_id}")
        totals = client_lifetime_totals(cat, each.filter("m is not null").select("client_id"))
        rows = each.join(totals, "client_id", "left").select(
            "m.event_id", "client_id", *[f"m.old.{c}" for c in DETAILS], "registration_date",
            F.col("m.event_ts").alias("deactivation_date"), F.lit(DEACTIVATION_REASON).alias("deactivation_reason"),
            "total_orders", "total_spent",
        )
        write_batch_output(rows, sink, ROWS, batch_id)

    return StateStream(spark, sink, "client_id", "event_id"), process

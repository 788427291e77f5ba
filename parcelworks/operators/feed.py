"""The change feed: typed events per topic, redeliveries removed, and validation.

The queue delivers at least once, so a redelivered event repeats the identical
row; every consumer keeps one row per ``event_id``. Events apply in
``(event_ts, event_id)`` order, never in arrival order, so late events land in
their place.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.sources.tables import Catalog, drop_copies

TOPIC_OPS: dict[str, tuple[str, ...]] = {
    "order_status": ("update",),
    "order_item": ("insert", "update", "delete"),
    "client": ("update",),
    "delivery_quote": ("request",),
}


def events(cat: Catalog, topic: str, ops: tuple[str, ...] | None = None, columns: list[str] | None = None) -> DataFrame:
    """Distinct events of one topic (and op), projected to ``columns`` plus id and time."""
    cols = list(dict.fromkeys(["event_id", "event_ts", "topic", "op", *(columns or [])]))
    df = cat.table("change_feed", cols).filter(F.col("topic") == topic)
    if ops:
        df = df.filter(F.col("op").isin(list(ops)))
    return drop_copies(df, "event_id")


def event_key() -> Column:
    """The order in which events apply."""
    return F.struct(F.col("event_ts"), F.col("event_id"))


# Packing (event_ts, event_id) into one exact number: microseconds times 2^64
# plus the id shifted into [0, 2^64), which keeps the order of the pair.
_ID_SPAN = Decimal(2**64)
_ID_SHIFT = Decimal(2**63)


def event_rank(ts: str = "event_ts", event_id: str = "event_id") -> Column:
    """(event_ts, event_id) as one ``decimal(38,0)`` with the same order, cheap to compare and aggregate."""
    micros = F.unix_micros(F.col(ts)).cast("decimal(38,0)")
    return (micros * F.lit(_ID_SPAN) + (F.col(event_id).cast("decimal(38,0)") + F.lit(_ID_SHIFT))).cast("decimal(38,0)")


def rank_time(rank: Column) -> Column:
    """The event time packed in an :func:`event_rank` value."""
    return F.timestamp_micros(F.floor(rank / F.lit(_ID_SPAN)).cast("bigint"))


def invalid_reason(topic: Column, op: Column, c: dict[str, Column]) -> Column:
    """Why an event is malformed (first reason that applies), or null when it is valid."""
    known = topic.isin(list(TOPIC_OPS))
    op_ok = F.lit(False)
    for t, ops in TOPIC_OPS.items():
        op_ok = op_ok | ((topic == t) & op.isin(list(ops)))
    missing = (
        ((topic == "order_status") & (c["order_id"].isNull() | c["new_status"].isNull()))
        | ((topic == "order_item") & (c["item_id"].isNull() | ((op == "insert") & (c["order_id"].isNull() | c["product_id"].isNull()))))
        | ((topic == "client") & (c["client_id"].isNull() | c["new_status"].isNull()))
        | ((topic == "delivery_quote") & c["order_id"].isNull())
    )
    return (
        F.when(~known, F.lit("unknown_topic"))
        .when(~op_ok, F.lit("bad_op"))
        .when(F.coalesce(missing, F.lit(False)), F.lit("missing_field"))
    )


FEED_FIELDS = ("order_id", "item_id", "client_id", "new_status", "product_id")


def classify(df: DataFrame) -> DataFrame:
    """``df`` with ``valid`` and ``reason`` columns."""
    reason = invalid_reason(F.col("topic"), F.col("op"), {c: F.col(c) for c in FEED_FIELDS})
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())

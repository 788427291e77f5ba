"""Rule jobs publish the tables they change, consistent with their outcomes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from parcelworks.operators import reports
from parcelworks.plans import defaults, rules as rule_jobs
from parcelworks.sources import snapshot
from parcelworks.sources.tables import Catalog


def _published(spark, outcomes):
    path = outcomes.inputFiles()[0]
    target = path[: path.index("/_log/")]
    return snapshot.open_snapshot(spark, target)


def test_added_lines_and_totals(spark, sf001):
    out = rule_jobs.add_order_items(spark, sf001)
    snap = _published(spark, out)
    added = {r["item_id"] for r in out.filter("outcome = 'added'").collect()}
    items = snap.table("order_items")
    assert {r["id"] for r in items.join(out.select(F.col("item_id").alias("id")), "id", "left_semi").collect()} == added
    touched = out.filter("outcome = 'added'").select("order_id").distinct()
    totals = {r["order_id"]: r["items_total"] for r in reports.order_totals(snap).join(touched, "order_id", "left_semi").collect()}
    stored = {r["id"]: r["order_total"] for r in snap.table("delivery_orders").join(touched.withColumnRenamed("order_id", "id"), "id", "left_semi").collect()}
    assert totals == stored


def test_removed_lines_are_gone(spark, sf001):
    out = rule_jobs.remove_order_items(spark, sf001)
    snap = _published(spark, out)
    gone = out.filter("removed").select(F.col("item_id").alias("id"))
    assert snap.table("order_items").join(gone, "id", "left_semi").count() == 0


def test_dispatch_snapshot(spark, sf001):
    out = rule_jobs.assign_couriers(spark, sf001)
    snap = _published(spark, out)
    orders = {r["id"]: r for r in snap.table("delivery_orders").collect()}
    assigned = Catalog(spark, sf001).table("order_statuses").filter("code = 'assigned'").first()["id"]
    for r in out.filter(F.col("courier_id").isNotNull()).collect():
        o = orders[r["order_id"]]
        assert o["courier_id"] == r["courier_id"] and o["status_id"] == assigned
        assert o["courier_assigned_at"].replace(tzinfo=None) == defaults.AS_OF


def test_guard_keeps_blocked_and_clears_deleted_couriers(spark, sf001):
    out = rule_jobs.guard_courier_deletes(spark, sf001)
    snap = _published(spark, out)
    staff = {r["id"] for r in snap.table("staff").collect()}
    for r in out.collect():
        assert (r["staff_id"] in staff) == r["blocked"]
    deleted = [r["staff_id"] for r in out.collect() if not r["blocked"]]
    if deleted:
        assert snap.table("delivery_orders").filter(F.col("courier_id").isin(deleted)).count() == 0


def test_priced_orders(spark, sf001):
    out = rule_jobs.price_deliveries(spark, sf001)
    snap = _published(spark, out)
    orders = {r["id"]: r["delivery_cost"] for r in snap.table("delivery_orders").collect()}
    cat = Catalog(spark, sf001)
    feed = {r["event_id"]: (r["event_ts"], r["order_id"]) for r in cat.table("change_feed").filter("topic = 'delivery_quote'").collect()}
    last = {}
    for r in out.filter("outcome = 'applied'").collect():
        ts, oid = feed[r["event_id"]]
        key = (ts, r["event_id"])
        if oid not in last or key > last[oid][0]:
            last[oid] = (key, r["cost"])
    assert all(orders[o] == c.quantize(Decimal("0.01")) for o, (_, c) in last.items())

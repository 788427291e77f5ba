"""Order-line events equal a plain one-at-a-time loop."""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq

from parcelworks.operators.lines import line_events, totals_after_line_events
from parcelworks.sources.tables import Catalog


def loop_totals(folder):
    rows = lambda t: pq.read_table(f"{folder}/{t}.parquet").to_pylist()
    orders = {o["id"] for o in rows("delivery_orders")}
    price = {p["id"]: p["price"] for p in rows("products")}
    lines = {i["id"]: dict(i) for i in rows("order_items")}
    events = {}
    for e in rows("change_feed"):
        if e["topic"] == "order_item" and e["op"] in ("insert", "update", "delete") and e["item_id"] is not None:
            events[e["event_id"]] = e
    touched = set()
    for e in sorted(events.values(), key=lambda e: (e["event_ts"], e["event_id"])):
        item = e["item_id"]
        if e["op"] == "insert":
            q = 1 if e["quantity"] is None else e["quantity"]
            if e["order_id"] in orders and e["product_id"] in price and q >= 1:
                lines[item] = {"id": item, "order_id": e["order_id"], "product_id": e["product_id"], "quantity": q, "price_at_order": price[e["product_id"]]}
                touched.add(e["order_id"])
        elif e["op"] == "update":
            if item in lines and e["quantity"] is not None and e["quantity"] >= 1:
                lines[item]["quantity"] = e["quantity"]
                touched.add(lines[item]["order_id"])
        elif item in lines:
            touched.add(lines.pop(item)["order_id"])
    totals = {o: Decimal("0.00") for o in touched if o in orders}
    for line in lines.values():
        if line["order_id"] in totals:
            totals[line["order_id"]] += line["quantity"] * line["price_at_order"]
    return totals


def test_line_events_equal_loop(spark, sf001):
    cat = Catalog(spark, sf001)
    got = {r["order_id"]: r["order_total"] for r in totals_after_line_events(cat, line_events(cat)).collect()}
    assert got == loop_totals(sf001)


def test_line_events_equal_loop_on_odd_rows(spark, odd):
    cat = Catalog(spark, odd)
    got = {r["order_id"]: r["order_total"] for r in totals_after_line_events(cat, line_events(cat)).collect()}
    assert got == loop_totals(odd)

"""Order-dependent rules equal a plain one-at-a-time loop."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parcelworks.operators import rules
from parcelworks.operators.rules import _slot_level
from parcelworks.sources.tables import Catalog
from tables import T0, event, order, staff, write_tables

FORWARD = {("created", "confirmed"), ("confirmed", "assigned"), ("assigned", "dispatched"), ("dispatched", "delivered")}
STAGE = {"confirmed": "confirmed_at", "assigned": "courier_assigned_at", "dispatched": "dispatched_at", "delivered": "delivered_at"}


def allowed(cur, new):
    return new == "cancelled" or (cur, new) in FORWARD


def loop_status(orders, statuses, events):
    """Sequential reference: apply each order's requests in (event_ts, event_id) order."""
    state = {o["id"]: statuses.get(o["status_id"]) for o in orders}
    times = {o["id"]: {c: o[c] for c in STAGE.values()} for o in orders}
    seen = {}
    for e in sorted(events, key=lambda e: (e["event_ts"], e["event_id"])):
        if e["event_id"] in seen:
            continue
        seen[e["event_id"]] = True
        oid = e["order_id"]
        if oid not in state:
            seen[e["event_id"]] = (None, None, "noop" if e["new_status"] == "cancelled" else "rejected")
            continue
        before = state[oid]
        if allowed(before, e["new_status"]):
            state[oid] = e["new_status"]
            col = STAGE.get(e["new_status"])
            if col and times[oid][col] is None:
                times[oid][col] = e["event_ts"]
            seen[e["event_id"]] = (before, e["new_status"], "accepted")
        else:
            seen[e["event_id"]] = (before, before, "rejected")
    return seen, state, times


def _rows(path):
    return pq.read_table(path).to_pylist()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_status_fold_equals_loop_on_data(spark, request, which):
    sf001 = request.getfixturevalue(which)
    cat = Catalog(spark, sf001)
    got = {r["event_id"]: (r["status_before"], r["status_after"], r["outcome"]) for r in rules.apply_status_changes(cat).collect()}
    orders = {o["id"]: o for o in _rows(f"{sf001}/delivery_orders.parquet")}.values()
    statuses = {s["id"]: s["code"] for s in _rows(f"{sf001}/order_statuses.parquet")}
    events = [e for e in _rows(f"{sf001}/change_feed.parquet") if e["topic"] == "order_status" and e["op"] == "update"]
    want, state, times = loop_status(list(orders), statuses, events)
    assert got == want
    ends = {r["order_id"]: r for r in rules.status_end_states(cat).collect()}
    touched = {e["order_id"] for e in events if e["order_id"] in state}
    assert set(ends) == touched
    for oid in touched:
        assert ends[oid]["status_code"] == state[oid]
        for col in STAGE.values():
            a, b = ends[oid][col], times[oid][col]
            assert (a.replace(tzinfo=None) if a else None) == (b.replace(tzinfo=None) if b else None), (oid, col)


def test_status_fold_hand_cases(spark, scratch):
    t = lambda m: T0 + dt.timedelta(minutes=m)
    orders = [order(1, 1), order(2, 5, delivered_at=t(0)), order(3, 6)]
    feed = [
        event(1, t(1), "order_status", "update", order_id=1, new_status="assigned"),
        event(2, t(2), "order_status", "update", order_id=1, new_status="confirmed"),
        event(3, t(3), "order_status", "update", order_id=1, new_status="assigned"),
        event(4, t(1), "order_status", "update", order_id=2, new_status="cancelled"),
        event(5, t(2), "order_status", "update", order_id=3, new_status="confirmed"),
        event(6, t(3), "order_status", "update", order_id=99, new_status="cancelled"),
        event(7, t(4), "order_status", "update", order_id=99, new_status="confirmed"),
        event(3, t(3), "order_status", "update", order_id=1, new_status="assigned"),
    ]
    cat = Catalog(spark, write_tables(spark, scratch, delivery_orders=orders, change_feed=feed))
    got = {r["event_id"]: r["outcome"] for r in rules.apply_status_changes(cat).collect()}
    assert got == {1: "rejected", 2: "accepted", 3: "accepted", 4: "accepted", 5: "rejected", 6: "noop", 7: "rejected"}
    ends = {r["order_id"]: r for r in rules.status_end_states(cat).collect()}
    assert ends[1]["status_code"] == "assigned"
    assert ends[1]["confirmed_at"].replace(tzinfo=None) == t(2)
    assert ends[2]["status_code"] == "cancelled" and ends[2]["delivered_at"].replace(tzinfo=None) == t(0)


def loop_dispatch(couriers, requests):
    """Sequential reference: each request to the smallest (load, hire_date, id)."""
    load = {c["courier_id"]: c["load"] for c in couriers}
    hire = {c["courier_id"]: c["hire_date"] for c in couriers}
    out = {}
    for order_id, seq in requests:
        if not load:
            out[order_id] = (None, None)
            continue
        best = min(load, key=lambda k: (load[k], hire[k], k))
        out[order_id] = (best, load[best])
        load[best] += 1
    return out


def test_dispatch_golden_case(spark, scratch):
    # A (load 0, hired 2020), B (load 0, hired 2019), C (load 2, hired 2018); five confirmed orders.
    people = [staff(1, hire=dt.date(2020, 1, 1)), staff(2, hire=dt.date(2019, 1, 1)), staff(3, hire=dt.date(2018, 1, 1))]
    busy = [order(100 + i, 3, courier_id=3) for i in range(2)]
    wanted = [order(i, 2, created_at=T0 + dt.timedelta(minutes=i)) for i in range(1, 6)]
    cat = Catalog(spark, write_tables(spark, scratch, staff=people, delivery_orders=busy + wanted))
    got = {r["order_id"]: r["courier_id"] for r in rules.assign_couriers(cat).collect()}
    assert [got[i] for i in range(1, 6)] == [2, 1, 2, 1, 3]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dispatch_equals_loop_on_data(spark, request, which):
    cat = Catalog(spark, request.getfixturevalue(which))
    got = {r["order_id"]: (r["courier_id"], r["load_before"]) for r in rules.assign_couriers(cat).collect()}
    couriers = [r.asDict() for r in rules.courier_load(cat).collect()]
    requests = [(r["order_id"], r["seq"]) for r in rules.dispatch_requests(cat).orderBy("seq").collect()]
    assert got == loop_dispatch(couriers, requests)


@pytest.mark.parametrize("seed", range(200))
def test_slot_level_is_lowest_sufficient(seed):
    rnd = random.Random(seed)
    loads = [rnd.randint(0, 6) for _ in range(rnd.randint(1, 6))]
    wanted = rnd.randint(0, 20)
    hist = sorted({(l, loads.count(l)) for l in loads})
    level = _slot_level(hist, wanted)
    offered = lambda t: sum(max(0, t - l + 1) for l in loads)
    assert offered(level) >= wanted
    assert level == min(loads) or offered(level - 1) < wanted


def test_added_lines_get_ids_of_their_own(spark, odd):
    """Requests without an id, for a taken id, twice for one id, and for more than a line can hold; made up for the test."""
    cat = Catalog(spark, odd)
    order, product = cat.order_ids().first()[0], cat.table("products", ["id"]).first()[0]
    top = cat.table("order_items", ["id"]).agg(F.max("id")).first()[0]
    asked = [(1, None, 1), (2, top, 2), (3, top + 5, 3), (4, top + 5, None), (5, None, 40_000), (6, None, 32_767)]
    requests = spark.createDataFrame(
        [(event, item, order, product, quantity) for event, item, quantity in asked],
        "event_id long, item_id long, order_id long, product_id long, quantity int",
    )
    outcomes = rules.add_order_items(cat, requests)
    assert {r.event_id for r in outcomes.collect() if r.outcome == "bad_quantity"} == {5}
    after = rules.items_after_adding(cat, outcomes)
    assert after.filter("id is null").count() == 0 and after.count() == after.select("id").distinct().count()
    new = after.join(cat.table("order_items", ["id"]), "id", "left_anti").orderBy("id").collect()
    assert [(r.id - top, r.quantity) for r in new] == [(5, 3), (6, 1), (7, 2), (8, 1), (9, 32_767)]
    everything = rules.items_after_adding(cat, rules.add_order_items(cat))
    assert everything.filter("id is null").count() == 0 and everything.count() == everything.select("id").distinct().count()

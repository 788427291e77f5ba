"""Snapshots, ingest, export and bulk writes: round trips and laws."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelworks.operators import integrity, rules, writes
from parcelworks.sources import ingest, snapshot
from parcelworks.sources.tables import Catalog, SchemaMismatchError
from tables import T0, event, order, staff, write_tables


def test_snapshot_round_trip(spark, sf0001, scratch):
    cat = Catalog(spark, sf0001)
    tables = snapshot.current_tables(cat)
    path, manifest = snapshot.write_snapshot(spark, tables, scratch, "s1")
    assert glob.glob(f"{path}/delivery_orders/created_month=*")
    snap = snapshot.open_snapshot(spark, path)
    counts = {r["table_name"]: r["rows_written"] for r in manifest.collect()}
    for name, df in tables.items():
        back = snap.table(name)
        assert back.schema.simpleString() == df.schema.simpleString()
        assert counts[name] == back.count()
        assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    with pytest.raises(snapshot.SnapshotExistsError):
        snapshot.write_snapshot(spark, tables, scratch, "s1")


def test_unpublished_snapshot_is_invisible(spark, sf0001, scratch):
    cat = Catalog(spark, sf0001)
    snapshot.write_table("staff", cat.table("staff"), f"{scratch}/half/staff")
    with pytest.raises(FileNotFoundError):
        snapshot.open_snapshot(spark, f"{scratch}/half")


def test_schema_mismatch_is_an_error(spark, scratch):
    spark.range(3).withColumn("name", F.lit("x")).write.parquet(f"{scratch}/staff_roles.parquet")
    with pytest.raises(SchemaMismatchError):
        Catalog(spark, scratch).table("staff_roles")


def test_ingest_law_and_clean_output(spark, odd, scratch):
    raw = Catalog(spark, odd)
    summary = ingest.ingest_snapshot(spark, raw, f"{scratch}/snap", f"{scratch}/quarantine").collect()
    for r in summary:
        assert r["rows_read"] == r["duplicates_dropped"] + r["rows_quarantined"] + r["rows_kept"]
    clean = snapshot.open_snapshot(spark, f"{scratch}/snap")
    assert integrity.check_unique(clean).count() == 0
    assert integrity.check_foreign_keys(clean).count() == 0
    again = ingest.ingest_snapshot(spark, raw, f"{scratch}/snap2", f"{scratch}/quarantine2").collect()
    assert sorted(map(tuple, summary)) == sorted(map(tuple, again))


def test_cascade_leaves_no_orphans(spark, sf001):
    cat = Catalog(spark, sf001)
    blocked = writes.blocked_clients(cat)
    after = writes.tables_after_delete(cat, "client_accounts", blocked)
    deleted = writes.delete_cascade(cat)
    gone_orders = deleted.filter("table_name = 'delivery_orders'").select("id")
    for t in ("order_items", "payments", "reviews"):
        assert after[t].join(gone_orders, after[t]["order_id"] == gone_orders["id"], "left_semi").count() == 0
    assert after["delivery_orders"].join(blocked, after["delivery_orders"]["client_id"] == blocked["id"], "left_semi").count() == 0


def test_address_delete_sets_pickup_null(spark, scratch):
    # Made-up orders: order 1 delivers to address 2, order 2 picks up at address 2.
    o1 = list(order(1)); o1[10] = 2
    o2 = list(order(2)); o2[11] = 2
    addresses = [(1, "Main St", "1", None, None, None, None, None, None), (2, "Side St", "5", None, None, None, None, None, None)]
    cat = Catalog(spark, write_tables(spark, scratch, delivery_orders=[tuple(o1), tuple(o2)], addresses=addresses))
    after = writes.tables_after_delete(cat, "addresses", spark.createDataFrame([(2,)], "id bigint"))
    orders = {r["id"]: r for r in after["delivery_orders"].collect()}
    assert set(orders) == {2} and orders[2]["pickup_address_id"] is None


def test_remove_last_line_gives_zero_total(spark, scratch):
    items = [(10, 2, Decimal("5.00"), 1, 1)]
    cat = Catalog(spark, write_tables(spark, scratch, delivery_orders=[order(1, total="10.00")], order_items=items,
                                      products=[(1, "Tea", None, Decimal("5.00"), Decimal("0.10"), None)]))
    out = rules.remove_order_items(cat, spark.createDataFrame([(10,)], "item_id bigint"))
    remaining = rules.items_after_removing(cat, out)
    totals = rules.orders_with_totals(cat, remaining, out.filter("removed").select("order_id"))
    assert totals.collect()[0]["order_total"] == Decimal("0.00")


def test_insert_rows_defaults_and_ids(spark, scratch):
    cat = Catalog(spark, write_tables(spark, scratch))
    # Made-up form input: one good row, one with a bad e-mail, one blank name.
    rows = spark.createDataFrame(
        [(1, " Ann Lee ", "ann@mail.example", "+7 900", None), (2, "Bob", "bob-at-mail", "+7 901", None), (3, "  ", "c@d.example", "+7", None)],
        "row long, full_name string, email string, phone string, status string",
    )
    outcomes, table = writes.insert_rows(cat, "client_accounts", rows, dt.datetime(2026, 12, 31, 12, 0))
    got = {r["row"]: r for r in outcomes.collect()}
    assert got[1]["outcome"] == "inserted" and got[1]["id"] == 2
    assert got[2]["outcome"] == "rejected" and "email:bad_email" in got[2]["errors"]
    assert got[3]["outcome"] == "rejected" and "full_name:required" in got[3]["errors"]
    new = {r["id"]: r for r in table.collect()}
    assert new[2]["status"] == "active" and new[2]["full_name"] == "Ann Lee"


def test_inserts_check_references_and_unique_values(spark, scratch):
    # Made-up payments: 1 and 2 for one order, 3 for an order that has one, 4 for no order, 5 by an unknown method, then 6 for its order.
    paid = [(7, Decimal("1.00"), "paid", None, T0, 12, 1)]
    orders = [order(10), order(11), order(12), order(12)]
    cat = Catalog(spark, write_tables(spark, scratch, delivery_orders=orders, payments=paid))
    rows = [(1, "10", "1"), (2, "10", "1"), (3, "12", "2"), (4, "99", "1"), (5, "11", "9"), (6, "11", "2")]
    rows = spark.createDataFrame([(*r, "5.00", "paid") for r in rows], "row long, order_id string, payment_method_id string, amount string, status string")
    outcomes, table = writes.insert_rows(cat, "payments", rows, T0)
    got = {r["row"]: (r["id"], r["errors"]) for r in outcomes.collect()}
    assert got == {
        1: (8, []), 2: (None, ["order_id:taken"]), 3: (None, ["order_id:taken"]), 4: (None, ["order_id:unknown"]),
        5: (None, ["payment_method_id:unknown"]), 6: (9, []),
    }
    assert sorted((r["id"], r["order_id"]) for r in table.collect()) == [(7, 12), (8, 10), (9, 11)]


def test_deletes_keep_couriers_with_open_orders_and_their_role(spark, scratch):
    couriers = [staff(1), staff(2), staff(3, role_id=2)]
    cat = Catalog(spark, write_tables(spark, scratch, staff=couriers, delivery_orders=[order(10, 3, courier_id=1), order(11, 5, courier_id=2)]))
    after = writes.tables_after_delete(cat, "staff", spark.createDataFrame([(1,), (2,)], "id long"))
    assert sorted(r["id"] for r in after["staff"].collect()) == [1, 3]
    after = writes.tables_after_delete(cat, "staff_roles", spark.createDataFrame([(1,), (2,)], "id long"))
    assert sorted(r["id"] for r in after["staff_roles"].collect()) == [1, 3]
    assert sorted(r["id"] for r in after["staff"].collect()) == [1, 2]


def test_nightly_snapshot_applies_every_topic(spark, sf001, scratch):
    from parcelworks.operators import lines, nightly

    cat = Catalog(spark, sf001)
    path, manifest = snapshot.write_snapshot(spark, nightly.next_tables(cat), scratch, "night")
    snap = snapshot.open_snapshot(spark, path)
    orders = {r["id"]: r for r in snap.table("delivery_orders").collect()}
    for r in rules.status_end_states(cat).collect():
        assert orders[r["order_id"]]["delivered_at"] == r["delivered_at"]
    for r in lines.totals_after_line_events(cat, lines.line_events(cat)).collect():
        assert orders[r["order_id"]]["order_total"] == r["order_total"]
    archive = snap.table("clients_archive").collect()
    assert sorted(a["archive_id"] for a in archive) == list(range(1, len(archive) + 1))
    assert len(archive) == rules.archive_deactivated_clients(cat).count()


def test_second_night_starts_from_the_first_and_keeps_its_archive(spark, scratch):
    from parcelworks.operators import nightly

    # Made-up client updates: both accounts are closed, one on each night.
    clients = [(i, f"c{i}@b.example", "+1", f"Client {i}", T0, "active") for i in (1, 2)]
    closed = [event(n, T0 + dt.timedelta(days=n), "client", "update", client_id=n, new_status="inactive", full_name=f"Client {n}") for n in (1, 2)]
    first = write_tables(spark, f"{scratch}/first", client_accounts=clients, change_feed=closed[:1])
    second = write_tables(spark, f"{scratch}/second", change_feed=closed[1:])
    one, _ = snapshot.write_snapshot(spark, nightly.next_tables(Catalog(spark, first)), scratch, "one")
    cat = snapshot.open_snapshot(spark, one, feed=f"{second}/change_feed.parquet")
    two, _ = snapshot.write_snapshot(spark, nightly.next_tables(cat), scratch, "two")
    after = snapshot.open_snapshot(spark, two)
    assert sorted((r.archive_id, r.client_id) for r in after.table("clients_archive").collect()) == [(1, 1), (2, 2)]
    assert {r.status for r in after.table("client_accounts").collect()} == {"inactive"}


def test_updates_fire_their_upkeep(spark, scratch):
    at = dt.datetime(2026, 12, 31, 12, 0)
    clients = [(1, "a@b.example", "+1", "Ann", dt.datetime(2020, 1, 1), "active"), (2, "c@d.example", "+2", "Bob", dt.datetime(2020, 1, 1), "inactive")]
    items = [(10, 2, Decimal("5.00"), 1, 1)]
    cat = Catalog(spark, write_tables(spark, scratch, client_accounts=clients, delivery_orders=[order(1, 2, total="10.00")], order_items=items,
                                      products=[(1, "Tea", None, Decimal("5.00"), Decimal("0.10"), None)]))
    # Both accounts set to inactive: only the active one is archived, with its old details.
    changes = spark.createDataFrame([(1, "Ann B", "inactive"), (2, "Bob", "inactive")], "id long, full_name string, status string")
    out = writes.apply_updates(cat, "client_accounts", changes, at)
    archive = out["clients_archive"].collect()
    assert [(r["client_id"], r["full_name"]) for r in archive] == [(1, "Ann")]
    # Editing the order to delivered stamps only delivered_at.
    out = writes.apply_updates(cat, "delivery_orders", spark.createDataFrame([(1, 5)], "id long, status_id long"), at)
    row = out["delivery_orders"].collect()[0]
    assert row["delivered_at"].replace(tzinfo=None) == at and row["dispatched_at"] is None and row["status_id"] == 5
    # Raising a line's quantity raises its order's total.
    out = writes.apply_updates(cat, "order_items", spark.createDataFrame([(10, 3)], "id long, quantity int"), at)
    assert out["delivery_orders"].collect()[0]["order_total"] == Decimal("15.00")


def test_jdbc_options():
    from parcelworks.sources.jdbc import jdbc_options

    assert jdbc_options("jdbc:postgresql://db/x", "orders", user="u", driver="org.postgresql.Driver") == {
        "url": "jdbc:postgresql://db/x", "dbtable": "orders", "user": "u", "driver": "org.postgresql.Driver"
    }

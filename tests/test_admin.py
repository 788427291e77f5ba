"""Admin list operations over any table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelworks.operators import admin
from parcelworks.sources.tables import Catalog
from tables import T0, order, write_tables


@pytest.fixture()
def cat(spark, scratch):
    # Made-up accounts and orders.
    clients = [(1, "ann@x.example", "+100", "Ann Lee", T0, "active"), (2, "bob@x.example", "+200", "Bob Ray", T0 + dt.timedelta(days=1), "blocked")]
    orders = [order(1, 1, client_id=1), order(2, 5, client_id=2, courier_id=None), order(3, 5, client_id=1, courier_id=7)]
    return Catalog(spark, write_tables(spark, scratch, client_accounts=clients, delivery_orders=orders + orders[:1]))


def test_term_search_per_table(cat):
    assert [r["id"] for r in admin.admin_search(cat, "client_accounts", "lee ann").collect()] == [1]
    assert sorted(r["id"] for r in admin.admin_search(cat, "delivery_orders", '"ann lee"').collect()) == [1, 3]
    assert admin.admin_search(cat, "delivery_orders", "").count() == 3


def test_equality_filters_and_null(cat):
    got = admin.filter_equals(cat, "delivery_orders", {"status_id": 5, "courier_id": "none"}).collect()
    assert [r["id"] for r in got] == [2]
    with pytest.raises(ValueError):
        admin.filter_equals(cat, "delivery_orders", {"comment": "x"})


def test_facets_under_other_filters(cat):
    rows = {(r["facet"], r["value"]): r["n"] for r in admin.facet_counts_filtered(cat, "delivery_orders", {"status_id": 5}).collect()}
    assert rows[("status_id", "1")] == 1 and rows[("status_id", "5")] == 2
    assert rows[("courier_id", None)] == 1 and rows[("courier_id", "7")] == 1


def test_default_listing_and_presets(cat):
    listed = [r["id"] for r in admin.list_table(cat, "client_accounts").orderBy("position").collect()]
    assert listed == [2, 1]
    assert admin.filter_preset(cat, "client_accounts", "this_year", dt.datetime(2026, 12, 31)).count() == 2


def test_diff_rows(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "y")], "id long, name string, note string")
    new = spark.createDataFrame([(1, "a", None), (2, "B", "x"), (4, "d", None)], "id long, name string, note string")
    got = {r["id"]: (r["action"], r["changed_fields"]) for r in admin.diff_rows(old, new, ["name", "note"]).collect()}
    assert got == {2: ("changed", ["name"]), 3: ("deleted", []), 4: ("added", [])}


def test_generic_paging_and_drilldown(spark, cat):
    from parcelworks.operators import reports, search

    page = search.paginate(cat.table("client_accounts"), [F.col("id").asc()], "7", 1).collect()
    assert [(r["position"], r["id"], r["page_number"], r["num_pages"]) for r in page] == [(2, 2, 2, 2)]
    rows = reports.date_drilldown(cat, 2026, 12).collect()
    assert {(r["level"], r["order_count"]) for r in rows if r["level"] != "day"} == {("year", 3), ("month", 3)}


def test_deleting_a_line_lowers_its_order_total(spark, scratch):
    from decimal import Decimal
    from parcelworks.operators import writes

    items = [(10, 2, Decimal("5.00"), 1, 1), (11, 1, Decimal("3.00"), 1, 1)]
    c = Catalog(spark, write_tables(spark, scratch, delivery_orders=[order(1, total="13.00")], order_items=items,
                                    products=[(1, "Tea", None, Decimal("5.00"), Decimal("0.10"), None)]))
    out = writes.tables_after_delete(c, "order_items", spark.createDataFrame([(10,)], "id long"))
    assert out["delivery_orders"].collect()[0]["order_total"] == Decimal("3.00")
    impact = {r["table_name"]: r["rows"] for r in writes.delete_impact(c, spark.createDataFrame([(1,)], "id long"), "products").collect()}
    assert impact == {"products": 1, "order_items": 2}

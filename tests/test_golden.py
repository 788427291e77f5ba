"""Hand-worked cases on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from parcelworks.functions.pricing import delivery_cost
from parcelworks.functions.text import split_terms
from parcelworks.operators import reports, search
from parcelworks.sources.tables import Catalog
from tables import T0, order, staff, write_tables

AS_OF = dt.datetime(2026, 12, 31, 23, 59, 59)


def test_delivery_cost_cases(spark):
    df = spark.createDataFrame(
        [(Decimal("12.5"), Decimal("7.25")), (Decimal("0"), Decimal("5")), (Decimal("3"), None), (None, Decimal("1"))],
        "km decimal(6,2), kg decimal(7,2)",
    )
    got = [r[0] for r in df.select(delivery_cost(F.col("km"), F.col("kg"))).collect()]
    assert got == [Decimal("286.25"), Decimal("150.00"), Decimal("180.00"), None]


def test_client_rating_cases(spark, scratch):
    old = AS_OF - dt.timedelta(days=400)
    recent = AS_OF - dt.timedelta(days=3)
    clients = [(i, f"c{i}@x.example", "+1", f"Client {i}", T0, "active") for i in (1, 2, 3)]
    # Client 1: 8 old orders with ratings summing to 33. Client 2: 6 orders this month, no reviews. Client 3: none.
    orders = [order(i, 5, client_id=1, created_at=old) for i in range(1, 9)] + [order(100 + i, 1, client_id=2, created_at=recent) for i in range(6)]
    ratings = [5, 5, 4, 4, 4, 4, 4, 3]
    reviews = [(i, ratings[i - 1], None, old, i) for i in range(1, 9)]
    cat = Catalog(spark, write_tables(spark, scratch, client_accounts=clients, delivery_orders=orders, reviews=reviews))
    got = {r["client_id"]: r for r in reports.client_rating(cat, AS_OF).collect()}
    assert got[1]["avg_review"] == Decimal("4.13") and got[1]["rating"] == Decimal("4.96")
    assert got[2]["rating"] == Decimal("10.00") and got[2]["orders_last_month"] == 6
    assert got[3]["rating"] == Decimal("6.00")


def test_courier_report_rounding_and_end_day(spark, scratch):
    start = dt.datetime(2026, 12, 1, 0, 0)
    def delivered(i, minutes, at=None):
        return order(i, 5, courier_id=1, created_at=start, delivered_at=at or start + dt.timedelta(minutes=minutes))
    orders = [delivered(1, 119), delivered(2, 120), delivered(3, 121),
              delivered(4, 0, dt.datetime(2026, 12, 31, 0, 0, 0)), delivered(5, 0, dt.datetime(2026, 12, 31, 0, 0, 1))]
    cat = Catalog(spark, write_tables(spark, scratch, staff=[staff(1)], delivery_orders=orders))
    rows = reports.courier_report(cat, dt.date(2026, 12, 1), dt.date(2026, 12, 31)).collect()
    assert len(rows) == 1 and rows[0]["total_deliveries"] == 4
    # Orders 1, 2 on time; 3 late; 4 delivered 30 days after creation.
    assert rows[0]["success_rate"] == Decimal("50.00")
    only_three = Catalog(spark, write_tables(spark, f"{scratch}/b", staff=[staff(1)], delivery_orders=orders[:3]))
    assert reports.courier_report(only_three, dt.date(2026, 12, 1), dt.date(2026, 12, 31)).collect()[0]["success_rate"] == Decimal("66.67")


def test_courier_stats_counts_cancelled(spark, scratch):
    orders = [order(1, 6, courier_id=1, created_at=AS_OF - dt.timedelta(days=2), cost="200.00")]
    cat = Catalog(spark, write_tables(spark, scratch, staff=[staff(1)], delivery_orders=orders + orders))
    rows = reports.courier_stats(cat, AS_OF).collect()
    assert [(r["total_deliveries"], r["total_earnings"]) for r in rows] == [(1, Decimal("200.00"))]


@pytest.mark.parametrize("page, expected", [("abc", 1), ("0", 3), ("3", 3), ("99", 3), ("2", 2)])
def test_page_numbers(spark, scratch, page, expected):
    orders = [order(i, created_at=T0 + dt.timedelta(minutes=i)) for i in range(1, 46)]
    cat = Catalog(spark, write_tables(spark, scratch, delivery_orders=orders))
    rows = search.order_search_page(cat, search.OrderSearch(), page, 20).collect()
    assert {r["page_number"] for r in rows} == {expected}
    assert len(rows) == (5 if expected == 3 else 20)
    assert rows[0]["num_pages"] == 3 and rows[0]["total_count"] == 45


def test_terms_match_in_any_order(spark, scratch):
    clients = [(1, "a@b.example", "+1", "Ann Lee", T0, "active")]
    cat = Catalog(spark, write_tables(spark, scratch, client_accounts=clients, delivery_orders=[order(1)]))
    assert search.search_clients(cat, "lee ann").count() == 0
    assert search.search_terms(cat, "lee ann").count() == 1
    assert split_terms('"ann lee" x  ""') == ["ann lee", "x"]


def test_literal_percent_and_underscore(spark, scratch):
    clients = [(1, "a_b@c.example", "+1", "A%B", T0, "active"), (2, "ab@c.example", "+2", "AxB", T0, "active")]
    cat = Catalog(spark, write_tables(spark, scratch, client_accounts=clients))
    assert [r["id"] for r in search.search_clients(cat, "%").collect()] == [1]
    assert [r["id"] for r in search.search_clients(cat, "a_b").collect()] == [1]


def test_recent_orders_keep_unknown_lookups(spark, scratch):
    orders = [order(i, created_at=T0 + dt.timedelta(minutes=i), client_id=9) for i in range(1, 13)]
    cat = Catalog(spark, write_tables(spark, scratch, delivery_orders=orders + orders[:3]))
    rows = search.recent_orders(cat, 10).collect()
    assert [r["id"] for r in sorted(rows, key=lambda r: r["position"])] == list(range(12, 2, -1))
    assert all(r["client_name"] is None for r in rows)


def test_recent_orders_with_many_copies_of_the_newest(spark, scratch):
    orders = [order(i, created_at=T0 + dt.timedelta(minutes=i)) for i in range(1, 13)]
    cat = Catalog(spark, write_tables(spark, scratch, delivery_orders=orders + [orders[-1]] * 15 + [orders[-2]] * 5))
    rows = sorted(search.recent_orders(cat, 10).collect(), key=lambda r: r["position"])
    assert [r["id"] for r in rows] == list(range(12, 2, -1))

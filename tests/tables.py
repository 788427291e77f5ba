"""Small hand-built table folders for tests.

Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from parcelworks.schema import SCHEMAS

TABLES = (
    "staff_roles", "order_statuses", "payment_methods", "staff", "client_accounts", "addresses",
    "products", "delivery_orders", "order_items", "payments", "reviews", "change_feed",
)

STATUSES = [(1, "created", "New", 10), (2, "confirmed", "Confirmed", 20), (3, "assigned", "Assigned", 30),
            (4, "dispatched", "On the way", 40), (5, "delivered", "Delivered", 50), (6, "cancelled", "Cancelled", 60),
            (7, "returned", "Returned", 70)]
ROLES = [(1, "courier", None), (2, "manager", None), (3, "admin", "")]
METHODS = [(1, "cash", "Cash", Decimal("0.00")), (2, "card", "Card", Decimal("1.50"))]

T0 = dt.datetime(2026, 12, 1, 10, 0, 0)


def order(id, status_id=1, client_id=1, courier_id=None, created_at=T0, total="0.00", cost="150.00", **times):
    return (id, Decimal(cost), Decimal(total), created_at, times.get("confirmed_at"), times.get("courier_assigned_at"),
            times.get("dispatched_at"), times.get("delivered_at"), None, client_id, 1, None, status_id, 1, courier_id)


def staff(id, role_id=1, status="works", hire=dt.date(2020, 1, 1), name=None):
    return (id, f"login{id}", "!", name or f"Staff {id}", "+100", status, hire, role_id)


def event(event_id, ts, topic, op, **kw):
    cols = ["order_id", "item_id", "client_id", "new_status", "product_id", "quantity", "distance_km", "weight_kg", "full_name", "email", "phone"]
    return (event_id, ts, topic, op, *[kw.get(c) for c in cols])


def write_tables(spark, folder: str, **rows) -> str:
    defaults = {"order_statuses": STATUSES, "staff_roles": ROLES, "payment_methods": METHODS,
                "client_accounts": [(1, "a@b.example", "+1", "Client One", T0, "active")],
                "addresses": [(1, "Main St", "1", None, None, None, None, None, None)]}
    for t in TABLES:
        data = rows.get(t, defaults.get(t, []))
        spark.createDataFrame(data, SCHEMAS[t]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{t}.parquet")
    return folder

"""Declared schemas and integrity rules of the delivery back-office tables.

Every table is read with the schema declared here, never an inferred one.
Money and weights are decimals, never floats; ids are 64-bit integers.
The key and reference lists drive the integrity checks, the delete cascade
and the snapshot ingest, so each rule is written once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(cols: list[tuple[str, object, bool]]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in cols])


MONEY = DecimalType(10, 2)

SCHEMAS: dict[str, StructType] = {
    "staff_roles": _struct([
        ("id", LongType(), False),
        ("name", StringType(), False),
        ("description", StringType(), True),
    ]),
    "order_statuses": _struct([
        ("id", LongType(), False),
        ("code", StringType(), False),
        ("name", StringType(), False),
        ("sort_order", ShortType(), False),
    ]),
    "payment_methods": _struct([
        ("id", LongType(), False),
        ("code", StringType(), False),
        ("name", StringType(), False),
        ("fee_percent", DecimalType(5, 2), False),
    ]),
    "staff": _struct([
        ("id", LongType(), False),
        ("login", StringType(), False),
        ("password_hash", StringType(), False),
        ("full_name", StringType(), False),
        ("phone", StringType(), False),
        ("status", StringType(), False),
        ("hire_date", DateType(), False),
        ("role_id", LongType(), False),
    ]),
    "client_accounts": _struct([
        ("id", LongType(), False),
        ("email", StringType(), False),
        ("phone", StringType(), False),
        ("full_name", StringType(), False),
        ("registration_date", TimestampType(), False),
        ("status", StringType(), False),
    ]),
    "addresses": _struct([
        ("id", LongType(), False),
        ("street", StringType(), False),
        ("house_number", StringType(), False),
        ("apartment_number", StringType(), True),
        ("entrance", StringType(), True),
        ("floor", IntegerType(), True),
        ("door_code", StringType(), True),
        ("latitude", DecimalType(10, 7), True),
        ("longitude", DecimalType(10, 7), True),
    ]),
    "products": _struct([
        ("id", LongType(), False),
        ("name", StringType(), False),
        ("description", StringType(), True),
        ("price", MONEY, False),
        ("weight_kg", DecimalType(5, 2), False),
        ("dimensions_cm", StringType(), True),
    ]),
    "delivery_orders": _struct([
        ("id", LongType(), False),
        ("delivery_cost", MONEY, False),
        ("order_total", MONEY, False),
        ("created_at", TimestampType(), False),
        ("confirmed_at", TimestampType(), True),
        ("courier_assigned_at", TimestampType(), True),
        ("dispatched_at", TimestampType(), True),
        ("delivered_at", TimestampType(), True),
        ("comment", StringType(), True),
        ("client_id", LongType(), False),
        ("delivery_address_id", LongType(), False),
        ("pickup_address_id", LongType(), True),
        ("status_id", LongType(), False),
        ("payment_method_id", LongType(), False),
        ("courier_id", LongType(), True),
    ]),
    "order_items": _struct([
        ("id", LongType(), False),
        ("quantity", ShortType(), False),
        ("price_at_order", MONEY, False),
        ("order_id", LongType(), False),
        ("product_id", LongType(), False),
    ]),
    "payments": _struct([
        ("id", LongType(), False),
        ("amount", MONEY, False),
        ("status", StringType(), False),
        ("transaction_number", StringType(), True),
        ("paid_at", TimestampType(), False),
        ("order_id", LongType(), False),
        ("payment_method_id", LongType(), False),
    ]),
    "reviews": _struct([
        ("id", LongType(), False),
        ("rating", ShortType(), False),
        ("text", StringType(), True),
        ("created_at", TimestampType(), False),
        ("order_id", LongType(), False),
    ]),
    "change_feed": _struct([
        ("event_id", LongType(), False),
        ("event_ts", TimestampType(), False),
        ("topic", StringType(), False),
        ("op", StringType(), False),
        ("order_id", LongType(), True),
        ("item_id", LongType(), True),
        ("client_id", LongType(), True),
        ("new_status", StringType(), True),
        ("product_id", LongType(), True),
        ("quantity", IntegerType(), True),
        ("distance_km", DecimalType(6, 2), True),
        ("weight_kg", DecimalType(7, 2), True),
        ("full_name", StringType(), True),
        ("email", StringType(), True),
        ("phone", StringType(), True),
    ]),
    "clients_archive": _struct([
        ("archive_id", LongType(), False),
        ("event_id", LongType(), True),
        ("client_id", LongType(), False),
        ("full_name", StringType(), True),
        ("email", StringType(), True),
        ("phone", StringType(), True),
        ("registration_date", TimestampType(), True),
        ("deactivation_date", TimestampType(), True),
        ("deactivation_reason", StringType(), True),
        ("total_orders", LongType(), True),
        ("total_spent", DecimalType(20, 2), True),
    ]),
}

# The eleven business tables, parents before children.
BUSINESS_TABLES: tuple[str, ...] = (
    "staff_roles",
    "order_statuses",
    "payment_methods",
    "staff",
    "client_accounts",
    "addresses",
    "products",
    "delivery_orders",
    "order_items",
    "payments",
    "reviews",
)

# Tables whose export may hold identical repeated rows (same id, same values).
MAY_REPEAT_ROWS: frozenset[str] = frozenset({"delivery_orders"})


@dataclass(frozen=True)
class UniqueKey:
    table: str
    column: str


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    on_delete: str = "cascade"  # "cascade" or "set_null"


UNIQUE_KEYS: tuple[UniqueKey, ...] = tuple(
    [UniqueKey(t, "id") for t in BUSINESS_TABLES]
    + [
        UniqueKey("staff_roles", "name"),
        UniqueKey("order_statuses", "code"),
        UniqueKey("payment_methods", "code"),
        UniqueKey("staff", "login"),
        UniqueKey("client_accounts", "email"),
        UniqueKey("payments", "order_id"),
        UniqueKey("reviews", "order_id"),
    ]
)

FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("staff", "role_id", "staff_roles"),
    ForeignKey("delivery_orders", "courier_id", "staff", "set_null"),
    ForeignKey("delivery_orders", "client_id", "client_accounts"),
    ForeignKey("delivery_orders", "delivery_address_id", "addresses"),
    ForeignKey("delivery_orders", "pickup_address_id", "addresses", "set_null"),
    ForeignKey("delivery_orders", "status_id", "order_statuses"),
    ForeignKey("delivery_orders", "payment_method_id", "payment_methods"),
    ForeignKey("payments", "payment_method_id", "payment_methods"),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("order_items", "order_id", "delivery_orders"),
    ForeignKey("payments", "order_id", "delivery_orders"),
    ForeignKey("reviews", "order_id", "delivery_orders"),
)


@dataclass(frozen=True)
class FieldRule:
    """Form rules of one text field: required, maximum length, e-mail shape."""

    column: str
    required: bool = True
    max_length: int | None = None
    email: bool = False


@dataclass(frozen=True)
class FormSpec:
    table: str
    fields: tuple[FieldRule, ...] = field(default_factory=tuple)


# Entry-form rules of client accounts (lengths as the model declares them).
CLIENT_FORM = FormSpec(
    "client_accounts",
    (
        FieldRule("full_name", True, 255),
        FieldRule("email", True, 254, email=True),
        FieldRule("phone", True, 20),
        FieldRule("status", False, 20),
    ),
)

# Entry-form rules of the other editable tables, used by insert_rows / update_rows.
FORMS: dict[str, FormSpec] = {
    "client_accounts": CLIENT_FORM,
    "staff": FormSpec(
        "staff",
        (
            FieldRule("login", True, 50),
            FieldRule("full_name", True, 255),
            FieldRule("phone", True, 20),
            FieldRule("status", True, 20),
        ),
    ),
    "addresses": FormSpec(
        "addresses",
        (
            FieldRule("street", True, 255),
            FieldRule("house_number", True, 20),
            FieldRule("apartment_number", False, 10),
            FieldRule("entrance", False, 10),
            FieldRule("door_code", False, 10),
        ),
    ),
    "products": FormSpec(
        "products",
        (FieldRule("name", True, 255), FieldRule("dimensions_cm", False, 50)),
    ),
    "staff_roles": FormSpec("staff_roles", (FieldRule("name", True, 50),)),
    "order_statuses": FormSpec(
        "order_statuses", (FieldRule("code", True, 20), FieldRule("name", True, 50))
    ),
    "payment_methods": FormSpec(
        "payment_methods", (FieldRule("code", True, 20), FieldRule("name", True, 50))
    ),
}

# Order status codes of the lifecycle, and the client status of a deactivated account.
STATUS_CREATED = "created"
STATUS_CONFIRMED = "confirmed"
STATUS_ASSIGNED = "assigned"
STATUS_DISPATCHED = "dispatched"
STATUS_DELIVERED = "delivered"
STATUS_CANCELLED = "cancelled"
# The forward chain of the order lifecycle; any status may also move to cancelled.
STATUS_CHAIN: tuple[str, ...] = (
    STATUS_CREATED,
    STATUS_CONFIRMED,
    STATUS_ASSIGNED,
    STATUS_DISPATCHED,
    STATUS_DELIVERED,
)
# The stage time each status sets when an order first reaches it.
STAGE_TIME_COLUMNS: dict[str, str] = {
    STATUS_CONFIRMED: "confirmed_at",
    STATUS_ASSIGNED: "courier_assigned_at",
    STATUS_DISPATCHED: "dispatched_at",
    STATUS_DELIVERED: "delivered_at",
}
COURIER_ROLE = "courier"
STAFF_WORKING = "works"
CLIENT_INACTIVE = "inactive"
# Reason written to the client archive on deactivation (the application's own wording).
DEACTIVATION_REASON = "Деактивация через систему управления"

"""Admin list operations over any business table: term search, filters, facets, sorting, change logs.

The admin lists of every table share the same operations; these functions
take the table name and use each table's own search fields, default order and
filterable columns. The order-list jobs in :mod:`parcelworks.operators.search`
and :mod:`parcelworks.operators.reports` are the order-table forms with the
order list's exact outputs.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.times import utc_literal
from parcelworks.functions.text import all_terms_match, split_terms
from parcelworks.operators.ranking import global_positions
from parcelworks.operators.search import period_bounds
from parcelworks.sources.tables import Catalog

# Fields the admin term search looks in, per table. Orders are searched by
# their client's name and phone.
SEARCH_FIELDS: dict[str, tuple[str, ...]] = {
    "staff_roles": ("name",),
    "payment_methods": ("name",),
    "products": ("name",),
    "client_accounts": ("full_name", "email", "phone"),
    "staff": ("full_name", "login", "phone"),
    "addresses": ("street", "house_number"),
    "delivery_orders": ("client_full_name", "client_phone"),
    "payments": ("transaction_number",),
}

# Columns the admin lists filter on by equality, per table.
FILTER_COLUMNS: dict[str, tuple[str, ...]] = {
    "products": ("price",),
    "client_accounts": ("status",),
    "staff": ("role_id", "status"),
    "addresses": ("street",),
    "delivery_orders": ("status_id", "payment_method_id", "courier_id"),
    "reviews": ("rating",),
    "payments": ("status", "payment_method_id"),
}

# Time columns the admin date presets apply to, per table.
PERIOD_COLUMNS: dict[str, str] = {
    "client_accounts": "registration_date",
    "delivery_orders": "created_at",
    "reviews": "created_at",
    "payments": "paid_at",
}

# Default listing order per table, as (column, direction); id breaks ties.
DEFAULT_ORDER: dict[str, tuple[tuple[str, str], ...]] = {
    "staff_roles": (("id", "asc"),),
    "payment_methods": (("id", "asc"),),
    "order_statuses": (("sort_order", "asc"),),
    "delivery_orders": (("created_at", "desc"),),
    "client_accounts": (("registration_date", "desc"),),
    "staff": (("hire_date", "asc"),),
    "products": (("name", "asc"),),
    "addresses": (("street", "asc"), ("house_number", "asc")),
}


def _rows(cat: Catalog, table: str) -> DataFrame:
    return cat.orders() if table == "delivery_orders" else cat.table(table)


def _searchable(cat: Catalog, table: str) -> DataFrame:
    rows = _rows(cat, table)
    if table != "delivery_orders":
        return rows
    clients = cat.table("client_accounts", ["id", "full_name", "phone"]).select(
        F.col("id").alias("c_id"), F.col("full_name").alias("client_full_name"), F.col("phone").alias("client_phone")
    )
    return rows.join(clients, rows["client_id"] == clients["c_id"], "left").drop("c_id")


def admin_search(cat: Catalog, table: str, query: str | None) -> DataFrame:
    """Rows of ``table`` where every term of ``query`` is in at least one of its search fields.

    Quoted phrases stay one term; an empty query keeps every row.
    """
    if table not in SEARCH_FIELDS:
        raise ValueError(f"no admin search on {table!r}")
    rows = _searchable(cat, table)
    terms = split_terms(query)
    if terms:
        rows = rows.filter(all_terms_match([F.col(c) for c in SEARCH_FIELDS[table]], terms))
    return rows.drop("client_full_name", "client_phone")


NULL_VALUE = "none"


def filter_equals(cat: Catalog, table: str, equals: dict[str, object]) -> DataFrame:
    """Rows of ``table`` whose columns equal the given values; the value 'none' means null."""
    allowed = FILTER_COLUMNS.get(table, ())
    rows = _rows(cat, table)
    for column, value in equals.items():
        if column not in allowed:
            raise ValueError(f"{table} has no admin filter on {column!r}")
        if value is None:
            continue
        if str(value) == NULL_VALUE:
            rows = rows.filter(F.col(column).isNull())
        else:
            rows = rows.filter(F.col(column).eqNullSafe(F.lit(value).cast(rows.schema[column].dataType)))
    return rows


def filter_preset(cat: Catalog, table: str, preset: str, as_of: datetime) -> DataFrame:
    """Rows of ``table`` whose time column falls in the admin date preset relative to ``as_of``."""
    column = PERIOD_COLUMNS.get(table)
    if column is None:
        raise ValueError(f"no date presets on {table!r}")
    bounds = period_bounds(as_of)
    if preset not in bounds:
        raise ValueError(f"unknown preset {preset!r}")
    lo, hi = bounds[preset]
    rows = _rows(cat, table)
    return rows.filter((F.col(column) >= utc_literal(lo)) & (F.col(column) < utc_literal(hi)))


def facet_counts_filtered(cat: Catalog, table: str, equals: dict[str, object] | None = None) -> DataFrame:
    """Per filter column of ``table``: its values and row counts under the other active filters.

    With no active filter all facets come from one pass; with filters, each
    facet is counted over the rows passing the filters on the other columns.
    """
    equals = {k: v for k, v in (equals or {}).items() if v is not None}
    parts = []
    for column in FILTER_COLUMNS.get(table, ()):
        others = {k: v for k, v in equals.items() if k != column}
        rows = filter_equals(cat, table, others)
        parts.append(
            rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(column).alias("facet"), F.col("value").cast("string").alias("value"), F.col("n").cast("bigint").alias("n")
            )
        )
    if not parts:
        raise ValueError(f"no admin filters on {table!r}")
    return reduce(lambda a, b: a.unionByName(b), parts)


def list_table(cat: Catalog, table: str, by: list[tuple[str, str]] | None = None) -> DataFrame:
    """``table`` numbered in the chosen or default order, then id; nulls last ascending, first descending."""
    keys = list(by or DEFAULT_ORDER.get(table, (("id", "desc"),)))
    rows = _rows(cat, table)
    order: list[Column] = []
    for column, direction in keys:
        if column not in rows.columns:
            raise ValueError(f"{table} has no column {column!r}")
        if direction not in ("asc", "desc"):
            raise ValueError(f"unknown sort direction: {direction!r}")
        order.append(F.col(column).asc_nulls_last() if direction == "asc" else F.col(column).desc_nulls_first())
    if not any(c == "id" for c, _ in keys):
        order.append(F.col("id").asc())
    return global_positions(rows, order)


def diff_rows(old: DataFrame, new: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """Rows added, changed or deleted between two versions of a table, with the changed column names.

    Values compare exactly; two nulls are equal.
    """
    o = old.select(F.col(key).alias("_key"), *[F.col(c).alias(f"o_{c}") for c in columns], F.lit(True).alias("_old"))
    n = new.select(F.col(key).alias("_nkey"), *[F.col(c).alias(f"n_{c}") for c in columns], F.lit(True).alias("_new"))
    j = o.join(n, o["_key"] == n["_nkey"], "full_outer")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in columns]))
    action = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("deleted"))
        .when(F.size(changed) > 0, F.lit("changed"))
    )
    out = j.select(F.coalesce(F.col("_key"), F.col("_nkey")).alias(key), action.alias("action"),
                   F.when(action == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_fields"))
    return out.filter(F.col("action").isNotNull())

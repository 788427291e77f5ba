"""List searches, admin filters, paging and sorted listings.

Predicates are plain Column expressions so Catalyst pushes the comparable ones
(dates, equality) into the Parquet scan. Text matching ignores case on both
sides and treats the search text literally. Result positions are numbered
with :func:`parcelworks.operators.ranking.global_positions`, which needs no
single-partition window; a page or a top-k uses Spark's ordered limit, which
keeps only the first rows of each partition before merging.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.functions.times import utc_literal
from parcelworks.functions.text import all_terms_match, any_icontains, split_terms
from parcelworks.operators.ranking import global_positions, global_slice
from parcelworks.sources.tables import Catalog


def _midnight(d: date) -> datetime:
    return datetime(d.year, d.month, d.day)


@dataclass(frozen=True)
class OrderSearch:
    """Filters of the order list; ``None`` means no filter."""

    client_text: str | None = None
    status_code: str | None = None
    date_from: date | None = None
    date_to: date | None = None
    courier_id: int | None = None


def matching_orders(cat: Catalog, f: OrderSearch) -> DataFrame:
    """Distinct orders with existing client, status, method and address that pass ``f``."""
    orders = cat.table(
        "delivery_orders",
        ["id", "created_at", "client_id", "status_id", "payment_method_id", "delivery_address_id", "courier_id"],
    )
    if f.date_from is not None:
        orders = orders.filter(F.col("created_at") >= utc_literal(_midnight(f.date_from)))
    if f.date_to is not None:
        orders = orders.filter(F.col("created_at") < utc_literal(_midnight(f.date_to) + timedelta(days=1)))
    if f.courier_id is not None:
        orders = orders.filter(F.col("courier_id") == F.lit(int(f.courier_id)))
    orders = cat.drop_copies(orders)
    statuses = cat.table("order_statuses", ["id", "code"])
    if f.status_code is not None:
        known = statuses.filter(F.col("code") == f.status_code).limit(1).count()
        if not known:
            raise ValueError(f"unknown order status code: {f.status_code!r}")
        statuses = statuses.filter(F.col("code") == f.status_code)
    o = orders.alias("o")
    s = statuses.alias("s")
    clients = cat.table("client_accounts", ["id", "full_name", "phone"]).alias("c")
    joined = o.join(s, F.col("o.status_id") == F.col("s.id")).join(clients, F.col("o.client_id") == F.col("c.id"))
    text = (f.client_text or "").strip()
    if text:
        joined = joined.filter(any_icontains([F.col("c.full_name"), F.col("c.phone")], text))
    methods = cat.table("payment_methods", ["id"])
    addresses = cat.table("addresses", ["id"])
    joined = joined.join(methods, F.col("o.payment_method_id") == methods["id"], "left_semi")
    joined = joined.join(addresses, F.col("o.delivery_address_id") == addresses["id"], "left_semi")
    return joined.select(
        F.col("o.id").alias("id"),
        F.col("o.created_at").alias("created_at"),
        F.col("o.client_id").alias("client_id"),
        F.col("s.code").alias("status_code"),
        F.col("o.courier_id").alias("courier_id"),
    )


def newest_first() -> list[Column]:
    """Newest creation time first, ties by smaller id."""
    return [F.col("created_at").desc(), F.col("id").asc()]


def search_orders(cat: Catalog, f: OrderSearch) -> DataFrame:
    """Every matching order, numbered newest first (ties by smaller id)."""
    return global_positions(matching_orders(cat, f), newest_first())


def parse_page(page: str | int | None) -> int | None:
    """The page as an integer, or ``None`` when it is not one."""
    if isinstance(page, int):
        return page
    try:
        return int(str(page).strip())
    except (TypeError, ValueError):
        return None


def paginate(df: DataFrame, order: list[Column], page: str | int | None, size: int = 20) -> DataFrame:
    """One page of ``df`` in ``order`` with page number, page count, row count and navigation flags.

    The page is parsed as an integer (1 when it is not one); a page below 1 or
    beyond the last gives the last page. Rows are ranked over all tasks and only
    the page's own stretch is read back, so the last page costs no more than the first.
    """
    wanted = parse_page(page)

    def stretch(total: int) -> tuple[int, int]:
        return (_page_shown(wanted, _page_count(total, size)) - 1) * size, size

    rows, total = global_slice(df, order, stretch)
    num_pages = _page_count(total, size)
    shown = _page_shown(wanted, num_pages)
    return rows.orderBy("position").select(
        "position",
        *df.columns,
        F.lit(shown).cast("int").alias("page_number"),
        F.lit(num_pages).cast("int").alias("num_pages"),
        F.lit(total).cast("bigint").alias("total_count"),
        F.lit(shown > 1).alias("has_previous"),
        F.lit(shown < num_pages).alias("has_next"),
    )


def _page_count(total: int, size: int) -> int:
    return max(1, math.ceil(total / size))


def _page_shown(wanted: int | None, num_pages: int) -> int:
    page = 1 if wanted is None else wanted
    return page if 1 <= page <= num_pages else num_pages


def order_search_page(cat: Catalog, f: OrderSearch, page: str | int | None, size: int = 20) -> DataFrame:
    """One page of the order search with page number, page count, match count and flags."""
    return paginate(matching_orders(cat, f), newest_first(), page, size)


def _text_search(df: DataFrame, cols: list[str], text: str | None) -> DataFrame:
    if not text:
        return df
    return df.filter(any_icontains([F.col(c) for c in cols], text))


def search_clients(cat: Catalog, text: str | None) -> DataFrame:
    """Clients whose name, e-mail or phone contains ``text``; newest registration first."""
    c = _text_search(cat.table("client_accounts"), ["full_name", "email", "phone"], text)
    ranked = global_positions(c, [F.col("registration_date").desc(), F.col("id").asc()])
    return ranked.select("position", "id", "full_name", "email", "phone", "registration_date", "status")


def search_users(cat: Catalog, text: str | None) -> DataFrame:
    """Staff with an existing role whose name, login or phone contains ``text``; earliest hire first.

    The password hash is never read.
    """
    staff = _text_search(
        cat.table("staff", ["id", "login", "full_name", "phone", "status", "hire_date", "role_id"]),
        ["full_name", "login", "phone"],
        text,
    ).alias("u")
    roles = cat.table("staff_roles", ["id", "name"]).alias("r")
    joined = staff.join(roles, F.col("u.role_id") == F.col("r.id")).select(
        F.col("u.id").alias("id"), "u.login", "u.full_name", "u.phone", "u.status", "u.hire_date", F.col("r.name").alias("role_name")
    )
    return global_positions(joined, [F.col("hire_date").asc(), F.col("id").asc()])


def search_products(cat: Catalog, text: str | None) -> DataFrame:
    """Products whose name or description contains ``text``; by name, then id."""
    p = _text_search(cat.table("products", ["id", "name", "description", "price"]), ["name", "description"], text)
    return global_positions(p.select("id", "name", "price"), [F.col("name").asc(), F.col("id").asc()])


def search_addresses(cat: Catalog, text: str | None) -> DataFrame:
    """Addresses whose street or house number contains ``text``; by street, house number as text, id."""
    a = _text_search(cat.table("addresses", ["id", "street", "house_number"]), ["street", "house_number"], text)
    return global_positions(a, [F.col("street").asc(), F.col("house_number").asc(), F.col("id").asc()])


def search_terms(cat: Catalog, query: str | None) -> DataFrame:
    """Orders whose client's name or phone contains every term of ``query`` (quoted phrases stay whole)."""
    terms = split_terms(query)
    orders = cat.orders("client_id")
    if not terms:
        return orders.select("id", "client_id")
    clients = cat.table("client_accounts", ["id", "full_name", "phone"])
    matching = clients.filter(all_terms_match([F.col("full_name"), F.col("phone")], terms)).select(F.col("id").alias("cid"))
    return orders.join(matching, orders["client_id"] == matching["cid"], "left_semi").select("id", "client_id")


NO_COURIER = "none"


def filter_values(cat: Catalog, status_code: str | None = None, method_code: str | None = None, courier: str | int | None = None) -> DataFrame:
    """Orders passing the admin equality filters; ``courier='none'`` keeps orders without a courier."""
    orders = cat.table("delivery_orders", ["id", "status_id", "payment_method_id", "courier_id"])
    if courier is not None:
        if str(courier) == NO_COURIER:
            orders = orders.filter(F.col("courier_id").isNull())
        else:
            orders = orders.filter(F.col("courier_id") == F.lit(int(courier)))
    if status_code is not None:
        ids = cat.lookup_ids("order_statuses", "code", [status_code])
        orders = orders.join(ids, orders["status_id"] == ids["id"], "left_semi")
    if method_code is not None:
        ids = cat.lookup_ids("payment_methods", "code", [method_code])
        orders = orders.join(ids, orders["payment_method_id"] == ids["id"], "left_semi")
    orders = cat.drop_copies(orders)
    return orders.select("id", "status_id", "payment_method_id", "courier_id")


def period_bounds(as_of: datetime) -> dict[str, tuple[datetime, datetime]]:
    """Half-open creation-time ranges of the admin date presets, relative to ``as_of``'s UTC date."""
    d = _midnight(as_of.date())
    month = d.replace(day=1)
    next_month = (month + timedelta(days=32)).replace(day=1)
    year = d.replace(month=1, day=1)
    return {
        "today": (d, d + timedelta(days=1)),
        "past_7_days": (d - timedelta(days=7), d + timedelta(days=1)),
        "this_month": (month, next_month),
        "this_year": (year, year.replace(year=year.year + 1)),
    }


def filter_period(cat: Catalog, as_of: datetime) -> DataFrame:
    """One row per preset and distinct order created inside the preset's range.

    The widest range is pushed to the scan; each order is tagged with every
    preset holding it.
    """
    bounds = period_bounds(as_of)
    lo = min(b[0] for b in bounds.values())
    hi = max(b[1] for b in bounds.values())
    orders = cat.table("delivery_orders", ["id", "created_at"]).filter(
        (F.col("created_at") >= utc_literal(lo)) & (F.col("created_at") < utc_literal(hi))
    )
    orders = cat.drop_copies(orders)
    presets = F.array(
        *[
            F.when((F.col("created_at") >= utc_literal(a)) & (F.col("created_at") < utc_literal(b)), F.lit(name))
            for name, (a, b) in bounds.items()
        ]
    )
    return orders.select(F.explode(F.array_compact(presets)).alias("preset"), "id", "created_at")


def list_sorted(cat: Catalog, keys: list[tuple[str, str]] | None = None) -> DataFrame:
    """Products numbered by the chosen keys, then id; nulls last ascending, first descending."""
    keys = keys or [("price", "desc"), ("name", "asc")]
    allowed = {"id", "name", "description", "price", "weight_kg", "dimensions_cm"}
    order = []
    for column, direction in keys:
        if column not in allowed:
            raise ValueError(f"unknown sort column: {column!r}")
        if direction not in ("asc", "desc"):
            raise ValueError(f"unknown sort direction: {direction!r}")
        order.append(F.col(column).asc_nulls_last() if direction == "asc" else F.col(column).desc_nulls_first())
    order.append(F.col("id").asc())
    return global_positions(cat.table("products", ["id", "name", "price", *{c for c, _ in keys} - {"id", "name", "price"}]), order).select(
        "position", "id", "name", "price"
    )


def newest_distinct(cat: Catalog, columns: list[str], n: int) -> DataFrame:
    """The ``n`` newest distinct orders (ties by smaller id), projected to ``columns``.

    Copies of an order share its (created_at, id) key, so they sit next to
    each other in that order. An ordered limit over the stored rows (no
    shuffle: each partition keeps its first rows) finds the key of the n-th
    distinct order, widening the limit only while copies leave fewer than n
    distinct ids. The rows at or above that key are then read with the key as
    a pushed-down filter and de-duplicated; they are only about n rows.
    """
    orders = cat.table("delivery_orders", list(dict.fromkeys(["id", "created_at", *columns])))
    if n <= 0:
        return orders.limit(0)
    limit = n
    while True:
        top = orders.select("created_at", "id").orderBy(*newest_first()).limit(limit).collect()
        keys = list(dict.fromkeys((r["created_at"], r["id"]) for r in top))
        if len(keys) >= n or len(top) < limit:
            break
        limit *= 2
    if not keys:
        return orders.limit(0)
    last_ts, last_id = keys[min(n, len(keys)) - 1]
    within = (F.col("created_at") > F.lit(last_ts)) | ((F.col("created_at") == F.lit(last_ts)) & (F.col("id") <= F.lit(last_id)))
    return cat.drop_copies(orders.filter(within)).orderBy(*newest_first()).limit(n)


def recent_orders(cat: Catalog, n: int = 10) -> DataFrame:
    """The ``n`` newest distinct orders with client, delivery address, status and courier names.

    The newest orders are found without de-duplicating the whole table (see
    :func:`newest_distinct`), so only ``n`` rows meet the lookups.
    """
    newest = newest_distinct(cat, ["client_id", "delivery_address_id", "status_id", "courier_id"], n).alias("o")
    c = cat.table("client_accounts", ["id", "full_name"]).alias("c")
    a = cat.table("addresses", ["id", "street", "house_number"]).alias("a")
    s = cat.table("order_statuses", ["id", "name"]).alias("s")
    k = cat.table("staff", ["id", "full_name"]).alias("k")
    joined = (
        newest.join(c, F.col("o.client_id") == F.col("c.id"), "left")
        .join(a, F.col("o.delivery_address_id") == F.col("a.id"), "left")
        .join(s, F.col("o.status_id") == F.col("s.id"), "left")
        .join(k, F.col("o.courier_id") == F.col("k.id"), "left")
    )
    return joined.select(
        F.row_number().over(Window.orderBy(F.col("o.created_at").desc(), F.col("o.id").asc())).cast("int").alias("position"),
        F.col("o.id").alias("id"),
        F.col("o.created_at").alias("created_at"),
        F.col("c.full_name").alias("client_name"),
        F.col("a.street").alias("street"),
        F.col("a.house_number").alias("house_number"),
        F.col("s.name").alias("status_name"),
        F.col("k.full_name").alias("courier_name"),
    )

"""Bulk writes: inserts with defaults and new ids, updates by id, cascading deletes.

Every write produces new versions of the tables it touches (DataFrames); the
snapshot writer publishes them together. Key sets of a cascade are computed
parent-first with semi and anti joins, so each level is one join of a child
table with the (distinct) deleted keys of its parent.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.times import utc_literal
from parcelworks.operators.integrity import stripped, validate_rows
from parcelworks.operators.ranking import global_positions
from parcelworks.operators.reports import client_lifetime_totals, line_sums
from parcelworks.operators.rules import delete_roles, guard_courier_deletes
from parcelworks.schema import CLIENT_INACTIVE, DEACTIVATION_REASON, FOREIGN_KEYS, FORMS, SCHEMAS, STAGE_TIME_COLUMNS, UNIQUE_KEYS
from parcelworks.sources.tables import Catalog

CASCADE_TABLES = ("client_accounts", "delivery_orders", "order_items", "payments", "reviews")


def deleted_keys(cat: Catalog, table: str, ids: DataFrame) -> dict[str, DataFrame]:
    """Distinct ids that deleting ``ids`` from ``table`` removes, per table, following cascade references.

    References whose policy is 'set null' do not delete their rows.
    """
    out: dict[str, DataFrame] = {table: ids.select(F.col(ids.columns[0]).alias("id")).distinct()}
    frontier = [table]
    while frontier:
        parent = frontier.pop(0)
        for fk in FOREIGN_KEYS:
            if fk.parent != parent or fk.on_delete != "cascade":
                continue
            child = cat.table(fk.table, ["id", fk.column])
            gone = child.join(out[parent].select(F.col("id").alias("gone")), child[fk.column] == F.col("gone"), "left_semi").select("id")
            out[fk.table] = out[fk.table].unionByName(gone).distinct() if fk.table in out else gone.distinct()
            frontier.append(fk.table)
    return out


def blocked_clients(cat: Catalog) -> DataFrame:
    """Client accounts with status exactly 'blocked'."""
    return cat.table("client_accounts", ["id", "status"]).filter(F.col("status") == "blocked").select("id")


def delete_cascade(cat: Catalog, ids: DataFrame | None = None) -> DataFrame:
    """(table_name, id) of every row deleting the client accounts ``ids`` removes (default: blocked accounts)."""
    keys = deleted_keys(cat, "client_accounts", ids if ids is not None else blocked_clients(cat))
    parts = [keys[t].select(F.lit(t).alias("table_name"), F.col("id").cast("bigint").alias("id")) for t in CASCADE_TABLES if t in keys]
    return reduce(lambda a, b: a.unionByName(b), parts)


def delete_impact(cat: Catalog, ids: DataFrame | None = None, table: str = "client_accounts") -> DataFrame:
    """Rows each table would lose by deleting ``ids`` from ``table``, zero counts included, nothing written.

    By default the blocked client accounts are deleted; the tables listed are
    the deleted table and every table its cascade reaches.
    """
    if table == "client_accounts":
        deleted = delete_cascade(cat, ids)
        listed = CASCADE_TABLES
    else:
        if ids is None:
            raise ValueError("ids are required to delete from a table other than client_accounts")
        keys = deleted_keys(cat, table, ids)
        deleted = reduce(lambda a, b: a.unionByName(b), [k.select(F.lit(t).alias("table_name"), F.col("id").cast("bigint").alias("id")) for t, k in keys.items()])
        listed = tuple(keys)
    counts = deleted.groupBy(F.col("table_name").alias("t")).agg(F.count(F.lit(1)).alias("n"))
    names = cat.spark.createDataFrame([(t,) for t in listed], "table_name string")
    return names.join(counts, names["table_name"] == counts["t"], "left").select(
        "table_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows")
    )


def deletable(cat: Catalog, table: str, ids: DataFrame) -> DataFrame:
    """``ids`` without couriers that hold open orders, and without roles that such couriers have."""
    ids = ids.select(F.col(ids.columns[0]).alias("id"))
    if table == "staff":
        held = guard_courier_deletes(cat, ids).filter("blocked").select(F.col("staff_id").alias("held"))
    elif table == "staff_roles":
        held = delete_roles(cat).filter("blocked").select(F.col("role_id").alias("held"))
    else:
        return ids
    return ids.join(held, F.col("id") == F.col("held"), "left_anti")


def tables_after_delete(cat: Catalog, table: str, ids: DataFrame) -> dict[str, DataFrame]:
    """New versions of the touched tables: cascaded rows removed, 'set null' references cleared.

    Rows that :func:`deletable` holds back stay, with everything that depends on them.
    """
    keys = deleted_keys(cat, table, deletable(cat, table, ids))
    out: dict[str, DataFrame] = {}
    for name, gone in keys.items():
        rows = cat.orders() if name == "delivery_orders" else cat.table(name)
        out[name] = rows.join(gone.select(F.col("id").alias("gone_id")), rows["id"] == F.col("gone_id"), "left_anti")
    for fk in FOREIGN_KEYS:
        if fk.on_delete != "set_null" or fk.parent not in keys:
            continue
        base = out.get(fk.table)
        if base is None:
            base = cat.orders() if fk.table == "delivery_orders" else cat.table(fk.table)
        gone = keys[fk.parent].select(F.col("id").alias(f"null_{fk.column}"))
        j = base.join(gone, base[fk.column] == gone[f"null_{fk.column}"], "left")
        cleared = F.when(F.col(f"null_{fk.column}").isNotNull(), F.lit(None)).otherwise(F.col(fk.column)).cast(SCHEMAS[fk.table][fk.column].dataType)
        out[fk.table] = j.select(*[cleared.alias(c) if c == fk.column else F.col(c) for c in base.columns])
    if "order_items" in keys and "delivery_orders" not in keys:
        # Deleting lines lowers their orders' goods totals.
        gone = cat.table("order_items", ["id", "order_id"]).join(keys["order_items"].select(F.col("id").alias("g")), F.col("id") == F.col("g"), "left_semi")
        touched = gone.select(F.col("order_id").alias("t_id")).distinct()
        remaining = out["order_items"]
        sums = line_sums(cat, remaining.select("order_id", "quantity", "price_at_order")).select(F.col("order_id").alias("s_id"), "items_sum")
        orders = out.get("delivery_orders", cat.orders())
        j = orders.join(touched, orders["id"] == touched["t_id"], "left").join(sums, orders["id"] == sums["s_id"], "left")
        total = F.when(F.col("t_id").isNotNull(), F.coalesce(F.col("items_sum"), F.lit(0)).cast("decimal(10,2)")).otherwise(F.col("order_total"))
        out["delivery_orders"] = j.select(*[total.alias(c) if c == "order_total" else F.col(c) for c in orders.columns])
    return out


# ---------------------------------------------------------------- inserts

INSERT_DEFAULTS = {
    "staff": {"status": "works"},
    "client_accounts": {"status": "active"},
    "payment_methods": {"fee_percent": "0.00"},
    "order_items": {"quantity": "1"},
}
# Columns set to the insert time when not given.
INSERT_TIME_COLUMNS = {
    "client_accounts": ("registration_date",),
    "delivery_orders": ("created_at",),
    "reviews": ("created_at",),
    "payments": ("paid_at",),
}


def _key_errors(cat: Catalog, table: str, rows: DataFrame) -> DataFrame:
    """``rows`` with ``errors`` for references to unknown rows and for unique values that are taken.

    Of several otherwise good rows with one unique value, the first in ``row`` order gets it.
    Only the stored keys that the rows name are looked up.
    """

    def marked(rows: DataFrame, keys: DataFrame, column: str, wrong: Column, error: str) -> DataFrame:
        value = F.col(f"t_{column}")
        joined = rows.join(keys, value == F.col("key"), "left")
        error_now = F.when(value.isNotNull() & wrong, F.array(F.lit(f"{column}:{error}"))).otherwise(F.array().cast("array<string>"))
        return joined.withColumn("errors", F.concat("errors", error_now)).select(*rows.columns)

    def stored_keys(source: str, column: str, named: str) -> DataFrame:
        wanted = rows.select(F.col(f"t_{named}").alias("wanted")).distinct()
        keys = cat.table(source, [column]).select(F.col(column).alias("key"))
        return keys.join(wanted, F.col("key") == F.col("wanted"), "left_semi").distinct()

    out = rows
    for fk in FOREIGN_KEYS:
        if fk.table == table:
            out = marked(out, stored_keys(fk.parent, "id", fk.column), fk.column, F.col("key").isNull(), "unknown")
    for unique in UNIQUE_KEYS:
        if unique.table == table and unique.column != "id":
            out = marked(out, stored_keys(table, unique.column, unique.column), unique.column, F.col("key").isNotNull(), "taken")
            good = out.filter(F.size("errors") == 0)
            first = good.groupBy(F.col(f"t_{unique.column}").alias("key")).agg(F.min("row").alias("first_row"))
            out = marked(out, first, unique.column, F.col("first_row") < F.col("row"), "taken")
    return out


def insert_rows(cat: Catalog, table: str, rows: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """Validate, default and append ``rows`` (text columns plus a ``row`` number) to ``table``.

    Returns (outcomes, new table). Valid rows get new ids after the current
    maximum, in ``row`` order; a new order's goods total starts at 0. Rows
    failing the table's form rules, whose values do not convert to the
    declared types, that refer to unknown rows or repeat a unique value are
    rejected with their errors.
    """
    schema = SCHEMAS[table]
    current = cat.orders() if table == "delivery_orders" else cat.table(table)
    given = set(rows.columns)
    cols = {}
    for f in schema.fields:
        if f.name == "id":
            continue
        v = stripped(F.col(f.name).cast("string")) if f.name in given else F.lit(None).cast("string")
        v = F.when(v == F.lit(""), F.lit(None)).otherwise(v)
        default = INSERT_DEFAULTS.get(table, {}).get(f.name)
        if default is not None:
            v = F.coalesce(v, F.lit(default))
        if f.name in INSERT_TIME_COLUMNS.get(table, ()):
            v = F.coalesce(v, F.lit(as_of.isoformat(sep=" ")))
        if table == "delivery_orders" and f.name == "order_total":
            v = F.lit("0.00")
        cols[f.name] = v
    text = rows.select("row", *[v.alias(n) for n, v in cols.items()])
    checked = text.select(
        "row", *cols, *[F.expr(f"try_cast(`{n}` AS {schema[n].dataType.simpleString()})").alias(f"t_{n}") for n in cols]
    )
    conversion = F.array_compact(F.array(*[F.when(F.col(n).isNotNull() & F.col(f"t_{n}").isNull(), F.lit(f"{n}:bad_value")) for n in cols]))
    required = F.array_compact(
        F.array(*[F.when(F.col(f"t_{f.name}").isNull(), F.lit(f"{f.name}:required")) for f in schema.fields if f.name != "id" and not f.nullable])
    )
    form = FORMS.get(table)
    if form is not None:
        form_errors = validate_rows(checked.select(F.col("row").alias("id"), *[F.col(r.column) for r in form.fields if r.column in cols]), form)
        form_errors = form_errors.groupBy(F.col("id").alias("row")).agg(F.collect_list(F.concat_ws(":", "field", "error")).alias("form_errors"))
        checked = checked.join(form_errors, "row", "left")
    else:
        checked = checked.withColumn("form_errors", F.array().cast("array<string>"))
    errors = F.array_distinct(F.concat(conversion, required, F.coalesce(F.col("form_errors"), F.array().cast("array<string>"))))
    checked = _key_errors(cat, table, checked.withColumn("errors", errors))
    valid = checked.filter(F.size("errors") == 0)
    start = current.agg(F.coalesce(F.max("id"), F.lit(0)).alias("start")).collect()[0]["start"]
    numbered = global_positions(valid.select("row", *[F.col(f"t_{n}").alias(n) for n in cols]), [F.col("row").asc()], name="k")
    added = numbered.select((F.lit(start) + F.col("k")).cast("bigint").alias("id"), *cols)
    new_table = current.unionByName(added.select(*schema.fieldNames()))
    ids = numbered.select("row", (F.lit(start) + F.col("k")).cast("bigint").alias("id"))
    outcomes = checked.join(ids, "row", "left").select(
        "row", "id", F.when(F.size("errors") == 0, F.lit("inserted")).otherwise(F.lit("rejected")).alias("outcome"), "errors"
    )
    return outcomes, new_table


# ---------------------------------------------------------------- updates

READ_ONLY = {"delivery_orders": ("order_total", "created_at"), "client_accounts": ("registration_date",)}


def update_rows(cat: Catalog, table: str, changes: DataFrame) -> DataFrame:
    """``table`` with the editable columns present in ``changes`` (keyed by ``id``) overwritten.

    A change row may set a column to null. Totals and creation times are read
    only; a blank staff password keeps the old hash.
    """
    current = cat.orders() if table == "delivery_orders" else cat.table(table)
    editable = [c for c in changes.columns if c != "id" and c in current.columns and c not in READ_ONLY.get(table, ())]
    ch = changes.select(F.col("id").alias("c_id"), *[F.col(c).alias(f"c_{c}") for c in editable], F.lit(True).alias("c_hit"))
    j = current.join(ch, current["id"] == ch["c_id"], "left")
    cols = []
    for c in current.columns:
        if c in editable:
            new = F.col(f"c_{c}").cast(current.schema[c].dataType)
            if table == "staff" and c == "password_hash":
                new = F.when(F.coalesce(F.col(f"c_{c}"), F.lit("")) == "", F.col(c)).otherwise(new)
            cols.append(F.when(F.col("c_hit").isNotNull(), new).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def stamp_on_update(old: DataFrame, new: DataFrame, cat: Catalog, as_of: datetime) -> DataFrame:
    """Orders after an edit: the stage time of a changed status is set to ``as_of`` if it was null."""
    statuses = cat.table("order_statuses", ["id", "code"]).select(F.col("id").alias("sid"), "code")
    o = old.select(F.col("id").alias("o_id"), F.col("status_id").alias("old_status"))
    j = new.join(o, new["id"] == o["o_id"], "left").join(statuses, new["status_id"] == statuses["sid"], "left")
    changed = F.col("o_id").isNotNull() & ~F.col("old_status").eqNullSafe(F.col("status_id"))
    cols = []
    for c in new.columns:
        code = next((k for k, v in STAGE_TIME_COLUMNS.items() if v == c), None)
        if code is None:
            cols.append(F.col(c))
        else:
            stamp = changed & (F.col("code") == code) & F.col(c).isNull()
            cols.append(F.when(stamp, utc_literal(as_of)).otherwise(F.col(c)).alias(c))
    return j.select(*cols)


def archive_on_update(cat: Catalog, old: DataFrame, new: DataFrame, as_of: datetime) -> DataFrame:
    """Archive rows for accounts an update moves to exactly 'inactive' from any other status.

    The row keeps the account's details before the update, ``as_of`` as the
    deactivation time and the client's lifetime totals.
    """
    o = old.select("id", *[F.col(c).alias(f"old_{c}") for c in ("full_name", "email", "phone", "registration_date", "status")])
    n = new.select(F.col("id").alias("n_id"), F.col("status").alias("new_status"))
    moved = o.join(n, o["id"] == n["n_id"]).filter(
        (F.col("new_status") == CLIENT_INACTIVE) & ~F.coalesce(F.col("old_status") == CLIENT_INACTIVE, F.lit(False))
    )
    totals = client_lifetime_totals(cat, moved.select("id"))
    return moved.join(totals, moved["id"] == totals["client_id"], "left").select(
        F.lit(None).cast("bigint").alias("event_id"),
        F.col("id").alias("client_id"),
        F.col("old_full_name").alias("full_name"),
        F.col("old_email").alias("email"),
        F.col("old_phone").alias("phone"),
        F.col("old_registration_date").alias("registration_date"),
        utc_literal(as_of).alias("deactivation_date"),
        F.lit(DEACTIVATION_REASON).alias("deactivation_reason"),
        "total_orders",
        "total_spent",
    )


def apply_updates(cat: Catalog, table: str, changes: DataFrame, as_of: datetime) -> dict[str, DataFrame]:
    """New versions of the tables an update of ``table`` changes, with the upkeep it fires.

    Orders get the stage time of a changed status stamped; client accounts
    moved to 'inactive' get archive rows (under ``clients_archive``); changed
    lines get their orders' goods totals recomputed.
    """
    old = cat.orders() if table == "delivery_orders" else cat.table(table)
    new = update_rows(cat, table, changes)
    out = {table: new}
    if table == "delivery_orders":
        out[table] = stamp_on_update(old, new, cat, as_of)
    elif table == "client_accounts":
        out["clients_archive"] = archive_on_update(cat, old, new, as_of)
    elif table == "order_items":
        touched = old.join(changes.select(F.col("id").alias("c_id")), old["id"] == F.col("c_id"), "left_semi").select("order_id")
        touched = touched.unionByName(new.join(changes.select(F.col("id").alias("c_id")), new["id"] == F.col("c_id"), "left_semi").select("order_id")).distinct()
        sums = line_sums(cat, new.select("order_id", "quantity", "price_at_order")).select(F.col("order_id").alias("s_id"), "items_sum")
        orders = cat.orders()
        t = touched.select(F.col("order_id").alias("t_id"))
        j = orders.join(t, orders["id"] == t["t_id"], "left").join(sums, orders["id"] == sums["s_id"], "left")
        total = F.when(F.col("t_id").isNotNull(), F.coalesce(F.col("items_sum"), F.lit(0)).cast("decimal(10,2)")).otherwise(F.col("order_total"))
        out["delivery_orders"] = j.select(*[total.alias(c) if c == "order_total" else F.col(c) for c in orders.columns])
    return out

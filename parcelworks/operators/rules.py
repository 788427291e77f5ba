"""Business rules as set-based batch transforms.

Each rule takes the current tables and a batch of requests (by default, the
requests of the change feed) and returns one outcome row per request; a
companion function returns the new version of the table it changes, which
:mod:`parcelworks.sources.snapshot` writes as a new snapshot. Rules that
depend on the order of requests never hold all requests of one order, client or
courier in memory:

* the status fold uses the shape of the status rule (a forward chain plus an
  absorbing ``cancelled``) and finds each accepted step as a minimum over the
  order's requests;
* dispatch turns courier loads into numbered slots and pairs the k-th request
  with the k-th slot by an equi-join on the number;
* the client archive pairs each update with the previous update of the same
  client through globally numbered positions.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.functions.times import utc_literal
from parcelworks.functions.pricing import delivery_cost
from parcelworks.operators import feed
from parcelworks.operators.lines import MAX_QUANTITY
from parcelworks.operators.ranking import global_positions
from parcelworks.operators.reports import client_lifetime_totals, courier_load, line_sums, open_order_counts
from parcelworks.schema import (
    CLIENT_INACTIVE,
    COURIER_ROLE,
    DEACTIVATION_REASON,
    STAGE_TIME_COLUMNS,
    STATUS_ASSIGNED,
    STATUS_CANCELLED,
    STATUS_CHAIN,
    STATUS_CONFIRMED,
)
from parcelworks.sources.tables import Catalog

ORDER_COLUMNS = (
    "id", "delivery_cost", "order_total", "created_at", "confirmed_at", "courier_assigned_at", "dispatched_at",
    "delivered_at", "comment", "client_id", "delivery_address_id", "pickup_address_id", "status_id",
    "payment_method_id", "courier_id",
)


def _known_orders(cat: Catalog, requests: DataFrame) -> DataFrame:
    """Ids of the orders that the requests' ``order_id`` values name and that exist."""
    return cat.orders_matching(requests.select("order_id")).select(F.col("id").alias("known_id"))


# ---------------------------------------------------------------- pricing


def price_deliveries(cat: Catalog, requests: DataFrame | None = None) -> DataFrame:
    """Outcome of every quote request: 'unknown_order', 'rejected' (no distance) or 'applied'."""
    q = requests if requests is not None else feed.events(cat, "delivery_quote", ("request",), ["order_id", "distance_km", "weight_kg"])
    known = _known_orders(cat, q)
    q = q.join(known, q["order_id"] == known["known_id"], "left")
    cost = delivery_cost(F.col("distance_km"), F.col("weight_kg"))
    outcome = F.when(F.col("known_id").isNull(), "unknown_order").when(F.col("distance_km").isNull(), "rejected").otherwise("applied")
    return q.select("event_id", "event_ts", "order_id", cost.alias("cost"), outcome.alias("outcome"))


def priced_orders(cat: Catalog, outcomes: DataFrame) -> DataFrame:
    """Distinct orders with ``delivery_cost`` set by their last applied request."""
    last = (
        outcomes.filter(F.col("outcome") == "applied")
        .groupBy(F.col("order_id").alias("p_order_id"))
        .agg(F.max_by("cost", feed.event_key()).alias("new_cost"))
    )
    orders = cat.orders()
    out = orders.join(last, orders["id"] == last["p_order_id"], "left")
    return out.select(
        *[F.coalesce(F.col("new_cost").cast("decimal(10,2)"), F.col("delivery_cost")).alias(c) if c == "delivery_cost" else F.col(c) for c in ORDER_COLUMNS]
    )


# ---------------------------------------------------------------- totals


def recompute_order_totals(cat: Catalog, items: DataFrame | None = None) -> DataFrame:
    """Per distinct order: stored total, total of its lines and the difference."""
    orders = cat.orders("order_total")
    sums = line_sums(cat, items)
    joined = orders.join(sums, orders["id"] == sums["order_id"], "left")
    new_total = F.coalesce(F.col("items_sum"), F.lit(Decimal("0.00"))).cast("decimal(20,2)")
    return joined.select(
        orders["id"].alias("order_id"),
        F.col("order_total").alias("old_total"),
        new_total.alias("new_total"),
        (new_total - F.col("order_total")).cast("decimal(21,2)").alias("difference"),
    )


def orders_with_totals(cat: Catalog, items: DataFrame | None = None, touched: DataFrame | None = None) -> DataFrame:
    """Distinct orders whose ``order_total`` is recomputed from ``items``.

    With ``touched`` (a one-column DataFrame of order ids) only those orders
    are recomputed; the others keep their stored total.
    """
    lines = items.select("order_id", "quantity", "price_at_order") if items is not None else None
    sums = line_sums(cat, lines).select(F.col("order_id").alias("s_order_id"), "items_sum")
    orders = cat.orders()
    out = orders.join(sums, orders["id"] == sums["s_order_id"], "left")
    recomputed = F.coalesce(F.col("items_sum"), F.lit(Decimal("0.00"))).cast("decimal(10,2)")
    if touched is not None:
        t = touched.select(F.col(touched.columns[0]).alias("t_id")).distinct()
        out = out.join(t, out["id"] == t["t_id"], "left")
        recomputed = F.when(F.col("t_id").isNotNull(), recomputed).otherwise(F.col("order_total"))
    return out.select(*[recomputed.alias(c) if c == "order_total" else F.col(c) for c in ORDER_COLUMNS])


# ---------------------------------------------------------------- order lines


def add_order_items(cat: Catalog, requests: DataFrame | None = None) -> DataFrame:
    """Outcome of every line-insert request, priced at the product's current price."""
    r = requests if requests is not None else feed.events(cat, "order_item", ("insert",), ["item_id", "order_id", "product_id", "quantity"])
    known = _known_orders(cat, r)
    products = cat.table("products", ["id", "price"]).select(F.col("id").alias("pid"), "price")
    r = r.join(known, r["order_id"] == known["known_id"], "left").join(products, r["product_id"] == products["pid"], "left")
    quantity = F.coalesce(F.col("quantity"), F.lit(1)).cast("int")
    outcome = (
        F.when(F.col("known_id").isNull(), "unknown_order")
        .when(F.col("pid").isNull(), "unknown_product")
        .when(~quantity.between(1, MAX_QUANTITY), "bad_quantity")
        .otherwise("added")
    )
    return r.select(
        "event_id",
        "item_id",
        "order_id",
        "product_id",
        quantity.alias("quantity"),
        F.col("price").alias("price_at_order"),
        outcome.alias("outcome"),
    )


def items_after_adding(cat: Catalog, outcomes: DataFrame) -> DataFrame:
    """``order_items`` with the added lines appended, each under an id of its own.

    A line keeps the id it was requested with, if that is free; of several
    requests for one id the first gets it. All others get new ids after the
    highest one known, in the order of their requests.
    """
    added = outcomes.filter(F.col("outcome") == "added")
    stored = cat.table("order_items", ["id"])
    asked = added.filter(F.col("item_id").isNotNull()).groupBy(F.col("item_id").alias("free_id")).agg(F.min("event_id").alias("first_event"))
    free = asked.join(stored, asked["free_id"] == stored["id"], "left_anti")
    placed = added.join(free, added["event_id"] == free["first_event"], "left")
    highest = stored.agg(F.max("id").alias("top")).unionByName(added.agg(F.max("item_id").alias("top"))).agg(F.max("top")).first()[0] or 0
    without = global_positions(placed.filter(F.col("free_id").isNull()).drop("free_id", "first_event"), [F.col("event_id")], "k")
    renumbered = without.withColumn("free_id", F.col("k") + F.lit(highest))
    added = placed.filter(F.col("free_id").isNotNull()).select(*renumbered.drop("k").columns).unionByName(renumbered.drop("k")).select(
        F.col("free_id").alias("id"),
        F.col("quantity").cast("smallint").alias("quantity"),
        F.col("price_at_order").cast("decimal(10,2)").alias("price_at_order"),
        "order_id",
        "product_id",
    )
    return cat.table("order_items").unionByName(added)


def remove_order_items(cat: Catalog, requests: DataFrame | None = None) -> DataFrame:
    """Per requested item id: whether the line exists, its order and its amount."""
    r = requests if requests is not None else feed.events(cat, "order_item", ("delete",), ["item_id"]).filter(F.col("item_id").isNotNull())
    ids = r.select(F.col("item_id").alias("req_item")).distinct()
    items = cat.table("order_items", ["id", "order_id", "quantity", "price_at_order"])
    j = ids.join(items, ids["req_item"] == items["id"], "left")
    return j.select(
        F.col("req_item").alias("item_id"),
        F.col("id").isNotNull().alias("removed"),
        "order_id",
        (F.col("price_at_order") * F.col("quantity")).cast("decimal(16,2)").alias("amount_removed"),
    )


def items_after_removing(cat: Catalog, outcomes: DataFrame) -> DataFrame:
    """``order_items`` without the removed lines."""
    gone = outcomes.filter("removed").select(F.col("item_id").alias("gone_id"))
    items = cat.table("order_items")
    return items.join(gone, items["id"] == gone["gone_id"], "left_anti")


# ---------------------------------------------------------------- statuses


def _status_requests(cat: Catalog) -> DataFrame:
    return feed.events(cat, "order_status", ("update",), ["order_id", "new_status"])


def _order_states(cat: Catalog, requests: DataFrame) -> DataFrame:
    """Distinct requested orders with their current status code (null when the status id resolves to nothing)."""
    orders = cat.orders_matching(requests.select("order_id"), ["status_id", *STAGE_TIME_COLUMNS.values()])
    statuses = cat.table("order_statuses", ["id", "code"]).select(F.col("id").alias("sid"), F.col("code").alias("s0"))
    return orders.join(statuses, orders["status_id"] == statuses["sid"], "left").drop("sid")


def _chain() -> Column:
    return F.array(*[F.lit(c) for c in STATUS_CHAIN])


def _chain_index(code: Column) -> Column:
    """0-based position of ``code`` in the forward chain, null when it is not on it."""
    pos = F.array_position(_chain(), code)
    return F.when(pos > 0, pos - 1)


def _chain_code(index: Column) -> Column:
    """The chain code at a 0-based position, null beyond the chain."""
    return F.when((index >= 0) & (index < len(STATUS_CHAIN)), F.element_at(_chain(), (index + 1).cast("int")))


def follow_status_requests(cat: Catalog, requests: DataFrame | None = None) -> DataFrame:
    """Status requests with the steps that their order takes.

    Under the status rule the state moves forward one chain step at a time until
    the first ``cancelled`` request (``c``), after which it stays ``cancelled``.
    So step j (``t1``, ``t2``, ...) is the earliest request for the j-th next
    chain code that comes after step j-1 and before the cancellation. All steps
    are minima over the requests of one order, which are sorted once; an order
    with very many requests spills to disk instead of filling memory.
    """
    r = requests if requests is not None else _status_requests(cat)
    r = r.select("event_id", "event_ts", "order_id", "new_status", feed.event_rank().alias("k"))
    states = _order_states(cat, r).withColumnRenamed("id", "known_id")
    i0 = _chain_index(F.col("s0"))
    rows = r.join(states, r["order_id"] == states["known_id"], "left").withColumn("i0", i0)
    rows = rows.withColumn("step", _chain_index(F.col("new_status")) - F.col("i0"))
    same_order = Window.partitionBy("order_id")
    rows = rows.withColumn("c", F.min(F.when(F.col("new_status") == STATUS_CANCELLED, F.col("k"))).over(same_order))
    open_still = F.col("c").isNull() | (F.col("k") < F.col("c"))
    for j in range(1, len(STATUS_CHAIN)):
        after_prev = F.lit(True) if j == 1 else F.col("k") > F.col(f"t{j - 1}")
        rows = rows.withColumn(f"t{j}", F.min(F.when((F.col("step") == j) & open_still & after_prev, F.col("k"))).over(same_order))
    return rows.drop("step", "status_id")


def _steps() -> list[Column]:
    return [F.col(f"t{j}") for j in range(1, len(STATUS_CHAIN))]


def outcomes_of(followed: DataFrame) -> DataFrame:
    """Per request of :func:`follow_status_requests`: status before and after, and the outcome."""
    is_known = F.col("known_id").isNotNull()
    before_steps = sum((F.coalesce((t < F.col("k")).cast("int"), F.lit(0)) for t in _steps()), F.lit(0))
    chain_state = F.when(F.col("i0").isNotNull(), _chain_code(F.col("i0") + before_steps)).otherwise(F.col("s0"))
    status_before = F.when(F.col("c").isNotNull() & (F.col("k") > F.col("c")), F.lit(STATUS_CANCELLED)).otherwise(chain_state)
    is_step = F.lit(False)
    for t in _steps():
        is_step = is_step | F.coalesce(t == F.col("k"), F.lit(False))
    accepted = (F.col("new_status") == STATUS_CANCELLED) | is_step
    return followed.select(
        "event_id",
        "event_ts",
        "order_id",
        "new_status",
        F.when(is_known, status_before).alias("status_before"),
        F.when(is_known, F.when(accepted, F.col("new_status")).otherwise(status_before)).alias("status_after"),
        F.when(is_known, F.when(accepted, "accepted").otherwise("rejected"))
        .otherwise(F.when(F.col("new_status") == STATUS_CANCELLED, "noop").otherwise("rejected"))
        .alias("outcome"),
    )


def summary_of(followed: DataFrame) -> DataFrame:
    """One row per known order of :func:`follow_status_requests`: its steps, former stage times and final status."""
    columns = ["s0", "i0", "c", *[f"t{j}" for j in range(1, len(STATUS_CHAIN))], *STAGE_TIME_COLUMNS.values()]
    # the requests of an order agree in all of these
    summary = followed.filter(F.col("known_id").isNotNull()).groupBy("order_id").agg(*[F.first(c).alias(c) for c in columns])
    n_steps = sum((t.isNotNull().cast("int") for t in _steps()), F.lit(0))
    final_code = F.when(F.col("c").isNotNull(), F.lit(STATUS_CANCELLED)).when(
        F.col("i0").isNotNull(), _chain_code(F.col("i0") + n_steps)
    ).otherwise(F.col("s0"))
    return summary.withColumn("final_code", final_code)


def fold_status_requests(cat: Catalog, requests: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply status requests per order in (event_ts, event_id) order: per-request outcomes and per-order summary."""
    followed = follow_status_requests(cat, requests)
    return outcomes_of(followed), summary_of(followed)


def apply_status_changes(cat: Catalog, requests: DataFrame | None = None) -> DataFrame:
    """One outcome row per status request: status before and after, accepted / rejected / noop."""
    outcomes, _ = fold_status_requests(cat, requests)
    return outcomes.drop("event_ts")


def status_end_states(cat: Catalog, requests: DataFrame | None = None) -> DataFrame:
    """Per order with requests: final status code and stage times after the accepted requests.

    An accepted confirmed / assigned / dispatched / delivered request sets that
    stage's time to its event time only when the time was null; nothing is
    ever cleared.
    """
    _, summary = fold_status_requests(cat, requests)
    return end_states_of(summary)


def end_states_of(summary: DataFrame) -> DataFrame:
    """Final status code and stage times from the per-order summary of :func:`fold_status_requests`."""
    steps = len(STATUS_CHAIN) - 1
    times = {}
    for code, column in STAGE_TIME_COLUMNS.items():
        stamp = None
        for j in range(1, steps + 1):
            hit = F.when(_chain_code(F.col("i0") + j) == F.lit(code), feed.rank_time(F.col(f"t{j}")))
            stamp = hit if stamp is None else F.coalesce(stamp, hit)
        times[column] = F.coalesce(F.col(column), stamp)
    return summary.select(
        "order_id",
        F.col("final_code").alias("status_code"),
        *[times[c].alias(c) for c in STAGE_TIME_COLUMNS.values()],
    )


def orders_after_status_changes(cat: Catalog, end_states: DataFrame) -> DataFrame:
    """Distinct orders with the final status id and stage times of ``end_states``."""
    statuses = cat.table("order_statuses", ["id", "code"]).select(F.col("id").alias("new_status_id"), F.col("code").alias("status_code"))
    e = end_states.join(statuses, "status_code", "left").select(
        F.col("order_id").alias("e_id"), "new_status_id", *[F.col(c).alias(f"e_{c}") for c in STAGE_TIME_COLUMNS.values()]
    )
    orders = cat.orders()
    out = orders.join(e, orders["id"] == e["e_id"], "left")
    cols = []
    for c in ORDER_COLUMNS:
        if c == "status_id":
            cols.append(F.coalesce(F.col("new_status_id"), F.col("status_id")).alias(c))
        elif c in STAGE_TIME_COLUMNS.values():
            cols.append(F.when(F.col("e_id").isNotNull(), F.col(f"e_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def stamp_status_times(cat: Catalog, as_of: datetime, requests: DataFrame | None = None) -> DataFrame:
    """Free status edits: each order's last requested known code, stamping only that stage if unset.

    No transition check is made and skipped stages stay null.
    """
    r = requests if requests is not None else _status_requests(cat)
    codes = cat.table("order_statuses", ["code"]).distinct()
    r = r.join(codes, r["new_status"] == codes["code"], "left_semi")
    last = r.groupBy("order_id").agg(F.max_by("new_status", feed.event_key()).alias("status_code"))
    orders = cat.orders_matching(last.select("order_id"), list(STAGE_TIME_COLUMNS.values()))
    j = orders.join(last, orders["id"] == last["order_id"])
    out = [F.col("id"), F.col("status_code")]
    for code, column in STAGE_TIME_COLUMNS.items():
        out.append(F.when((F.col("status_code") == code) & F.col(column).isNull(), utc_literal(as_of)).otherwise(F.col(column)).alias(column))
    return j.select(*out)


# ---------------------------------------------------------------- dispatch


def dispatch_requests(cat: Catalog) -> DataFrame:
    """Distinct confirmed orders numbered by (created_at, id) as ``seq``."""
    confirmed = cat.lookup_ids("order_statuses", "code", [STATUS_CONFIRMED])
    orders = cat.table("delivery_orders", ["id", "created_at", "status_id"])
    orders = orders.join(confirmed, orders["status_id"] == confirmed["id"], "left_semi")
    orders = cat.drop_copies(orders)
    numbered = global_positions(orders.select(F.col("id").alias("order_id"), "created_at"), [F.col("created_at").asc(), F.col("order_id").asc()], name="seq")
    return numbered.select("order_id", "seq")


def assign_couriers(cat: Catalog, requests: DataFrame | None = None) -> DataFrame:
    """Give each request in ``seq`` order to the least-loaded working courier, loads rising as they go.

    Equal to the one-at-a-time loop: a courier with load L offers slots L, L+1,
    ...; the k-th request takes the k-th slot in (slot, hire_date, courier id)
    order. Only the slots up to the lowest level T that offers enough of them
    are generated (at most requests + couriers rows). T is found from the
    histogram of loads, a table with one row per distinct load.
    """
    reqs = requests if requests is not None else dispatch_requests(cat)
    n_requests = reqs.count()
    loads = courier_load(cat)
    hist = loads.groupBy("load").agg(F.count(F.lit(1)).alias("n")).collect()
    level = _slot_level(sorted((int(r["load"]), int(r["n"])) for r in hist), n_requests)
    if level is None:
        return reqs.select("order_id", "seq", F.lit(None).cast("bigint").alias("courier_id"), F.lit(None).cast("bigint").alias("load_before"))
    slots = loads.filter(F.col("load") <= level).select(
        "courier_id", "hire_date", F.explode(F.sequence(F.col("load"), F.lit(level).cast("bigint"))).alias("slot")
    )
    ranked = global_positions(slots, [F.col("slot").asc(), F.col("hire_date").asc(), F.col("courier_id").asc()], name="rank")
    out = reqs.join(ranked, reqs["seq"] == ranked["rank"], "left").select(
        "order_id", F.col("seq").cast("bigint").alias("seq"), "courier_id", F.col("slot").cast("bigint").alias("load_before")
    )
    return out


def _slot_level(hist: list[tuple[int, int]], wanted: int) -> int | None:
    """Lowest load level T at which the couriers offer at least ``wanted`` slots.

    Couriers with load L <= T offer T - L + 1 slots each. ``hist`` is
    (load, couriers) sorted by load. None when nobody works.
    """
    if not hist:
        return None
    cum_n = 0
    cum_s = 0
    for i, (load, n) in enumerate(hist):
        cum_n += n
        cum_s += n * load
        nxt = hist[i + 1][0] if i + 1 < len(hist) else None
        # slots at level T in [load, nxt): cum_n * (T + 1) - cum_s
        need = -(-(wanted + cum_s) // cum_n) - 1
        level = max(load, need)
        if nxt is None or level < nxt:
            return level
    return None


def orders_after_dispatch(cat: Catalog, assignments: DataFrame, as_of: datetime) -> DataFrame:
    """Distinct orders with assigned requests set to their courier, status assigned and ``courier_assigned_at = as_of``."""
    statuses = cat.table("order_statuses", ["id", "code"]).select(F.col("id").alias("assigned_status"), "code")
    a = assignments.filter(F.col("courier_id").isNotNull()).select(
        F.col("order_id").alias("a_id"), F.col("courier_id").alias("new_courier"), F.lit(STATUS_ASSIGNED).alias("code")
    )
    a = a.join(statuses, "code", "left")
    orders = cat.orders()
    out = orders.join(a, orders["id"] == a["a_id"], "left")
    hit = F.col("a_id").isNotNull()
    cols = []
    for c in ORDER_COLUMNS:
        if c == "courier_id":
            cols.append(F.when(hit, F.col("new_courier")).otherwise(F.col(c)).alias(c))
        elif c == "status_id":
            cols.append(F.when(hit, F.coalesce(F.col("assigned_status"), F.col(c))).otherwise(F.col(c)).alias(c))
        elif c == "courier_assigned_at":
            cols.append(F.when(hit, utc_literal(as_of)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


# ---------------------------------------------------------------- client archive


def client_updates(cat: Catalog) -> DataFrame:
    """Distinct client-update events of known clients."""
    e = feed.events(cat, "client", ("update",), ["client_id", "new_status", "full_name", "email", "phone"]).filter(F.col("client_id").isNotNull())
    clients = cat.table("client_accounts", ["id"])
    return e.join(clients, e["client_id"] == clients["id"], "left_semi")


def archive_deactivated_clients(cat: Catalog, updates: DataFrame | None = None) -> DataFrame:
    """One archive row per update that moves a known client to exactly 'inactive' from any other status.

    The old row of an update is the previous update's image of the same client
    (the stored row for the first one). Updates are numbered globally in
    (client_id, event_ts, event_id) order and each is joined to number - 1,
    an equi-join on a unique key, so a client with very many updates is spread
    over many tasks.
    """
    u = updates if updates is not None else client_updates(cat)
    numbered = global_positions(
        u.select("event_id", "event_ts", "client_id", "new_status", "full_name", "email", "phone"),
        [F.col("client_id").asc(), F.col("event_ts").asc(), F.col("event_id").asc()],
        name="pos",
    )
    prev = numbered.select(
        (F.col("pos") + 1).alias("next_pos"),
        F.col("client_id").alias("p_client"),
        F.col("new_status").alias("p_status"),
        F.col("full_name").alias("p_full_name"),
        F.col("email").alias("p_email"),
        F.col("phone").alias("p_phone"),
    )
    cur = numbered.filter(F.col("new_status") == CLIENT_INACTIVE)
    j = cur.join(prev, (cur["pos"] == prev["next_pos"]) & (cur["client_id"] == prev["p_client"]), "left")
    stored = cat.table("client_accounts", ["id", "full_name", "email", "phone", "registration_date", "status"]).select(
        F.col("id").alias("s_id"),
        F.col("full_name").alias("s_full_name"),
        F.col("email").alias("s_email"),
        F.col("phone").alias("s_phone"),
        "registration_date",
        F.col("status").alias("s_status"),
    )
    j = j.join(stored, j["client_id"] == stored["s_id"])
    has_prev = F.col("p_client").isNotNull()
    old = {c: F.when(has_prev, F.col(f"p_{c}")).otherwise(F.col(f"s_{c}")) for c in ("full_name", "email", "phone")}
    old_status = F.when(has_prev, F.col("p_status")).otherwise(F.col("s_status"))
    archived = j.filter(~F.coalesce(old_status == CLIENT_INACTIVE, F.lit(False)))
    totals = client_lifetime_totals(cat, archived.select("client_id"))
    out = archived.join(totals, archived["client_id"] == totals["client_id"], "left").select(
        "event_id",
        archived["client_id"],
        old["full_name"].alias("full_name"),
        old["email"].alias("email"),
        old["phone"].alias("phone"),
        "registration_date",
        F.col("event_ts").alias("deactivation_date"),
        F.lit(DEACTIVATION_REASON).alias("deactivation_reason"),
        "total_orders",
        "total_spent",
    )
    return out


def clients_after_updates(cat: Catalog, updates: DataFrame | None = None) -> DataFrame:
    """``client_accounts`` with each client's last update image applied."""
    u = updates if updates is not None else client_updates(cat)
    last = u.groupBy("client_id").agg(
        F.max_by(F.struct("full_name", "email", "phone", F.col("new_status").alias("status")), feed.event_key()).alias("img")
    )
    clients = cat.table("client_accounts")
    j = clients.join(last, clients["id"] == last["client_id"], "left")
    hit = F.col("img").isNotNull()
    cols = [F.when(hit, F.col(f"img.{c}")).otherwise(F.col(c)).alias(c) if c in ("full_name", "email", "phone", "status") else F.col(c) for c in clients.columns]
    return j.select(*cols)


# ---------------------------------------------------------------- deletes


def guard_courier_deletes(cat: Catalog, requested: DataFrame | None = None) -> DataFrame:
    """Check staff deletions: a courier with open orders is blocked; others pass.

    By default every fired staff member is requested. When no role is named
    'courier', every requested user is checked as a courier.
    """
    staff = cat.table("staff", ["id", "role_id", "status"])
    req = requested if requested is not None else staff.filter(F.col("status") == "fired").select("id")
    req = req.select(F.col(req.columns[0]).alias("staff_id")).distinct()
    courier_roles = cat.lookup_ids("staff_roles", "name", [COURIER_ROLE])
    no_courier_role = courier_roles.limit(1).count() == 0
    roles = staff.select(F.col("id").alias("sid"), "role_id")
    r = req.join(roles, req["staff_id"] == roles["sid"], "left")
    if no_courier_role:
        is_courier = F.lit(True)
    else:
        cr = courier_roles.select(F.col("id").alias("courier_role"))
        r = r.join(cr, r["role_id"] == cr["courier_role"], "left")
        is_courier = F.col("courier_role").isNotNull()
    open_counts = open_order_counts(cat, req.select("staff_id"))
    r = r.join(open_counts, r["staff_id"] == open_counts["courier_id"], "left")
    open_orders = F.when(is_courier, F.coalesce(F.col("open_orders"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    return r.select(
        "staff_id",
        is_courier.alias("is_courier"),
        open_orders.alias("open_orders"),
        (is_courier & (open_orders > 0)).alias("blocked"),
    )


def delete_roles(cat: Catalog) -> DataFrame:
    """Whether each staff role may be deleted with its staff: not while one of its couriers holds open orders.

    ``orders_released`` counts the orders that lose their courier.
    """
    staff = cat.table("staff", ["id", "role_id"])
    checks = guard_courier_deletes(cat, staff.select("id"))
    held = cat.orders("courier_id").groupBy("courier_id").agg(F.count(F.lit(1)).alias("orders"))
    per_role = (
        staff.join(checks, F.col("id") == F.col("staff_id"))
        .join(held, F.col("staff_id") == F.col("courier_id"), "left")
        .groupBy("role_id")
        .agg(
            F.count(F.lit(1)).alias("staff_count"),
            F.count_if("blocked").alias("blocking_staff"),
            F.sum("open_orders").alias("open_orders"),
            F.sum("orders").alias("orders"),
        )
    )
    roles = cat.table("staff_roles", ["id", "name"]).withColumnRenamed("name", "role_name")
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("staff_count", "blocking_staff", "open_orders", "orders")}
    blocked = counts["blocking_staff"] > 0
    return roles.join(per_role, F.col("id") == F.col("role_id"), "left").select(
        F.col("id").alias("role_id"),
        "role_name",
        *[counts[c].alias(c) for c in ("staff_count", "blocking_staff", "open_orders")],
        blocked.alias("blocked"),
        F.when(blocked, F.lit(0)).otherwise(counts["orders"]).cast("bigint").alias("orders_released"),
    )

"""Finance and operations data-quality reports.

Both are one pass over a fact table joined to its lookups, with the issues of
a row collected into an array in a fixed order; rows without issues are left
out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.schema import STAGE_TIME_COLUMNS, STATUS_CHAIN
from parcelworks.sources.tables import Catalog


def _issues(pairs: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in pairs]))


def payment_reconciliation(cat: Catalog) -> DataFrame:
    """Payments that disagree with their order or are recorded inconsistently.

    Issues, in order: ``unknown_order``; ``amount_mismatch`` (amount differs
    from the order's goods total plus delivery cost); ``method_mismatch`` (the
    payment's method differs from the order's); ``unknown_method``;
    ``status_not_normalized`` (status text not in lower case without
    surrounding spaces).
    """
    p = cat.table("payments", ["id", "order_id", "amount", "payment_method_id", "status"]).alias("p")
    o = cat.orders("order_total", "delivery_cost", "payment_method_id").alias("o")
    m = cat.table("payment_methods", ["id"]).alias("m")
    j = p.join(o, F.col("p.order_id") == F.col("o.id"), "left").join(m, F.col("p.payment_method_id") == F.col("m.id"), "left")
    expected = (F.col("o.order_total") + F.col("o.delivery_cost")).cast("decimal(11,2)")
    found = F.col("o.id").isNotNull()
    status = F.col("p.status")
    issues = _issues([
        ("unknown_order", ~found),
        ("amount_mismatch", found & (F.col("p.amount") != expected)),
        ("method_mismatch", found & (F.col("p.payment_method_id") != F.col("o.payment_method_id"))),
        ("unknown_method", F.col("m.id").isNull()),
        ("status_not_normalized", status != F.lower(F.trim(status))),
    ])
    out = j.select(
        F.col("p.id").alias("payment_id"),
        F.col("p.order_id").alias("order_id"),
        F.col("p.amount").alias("amount"),
        expected.alias("expected_amount"),
        (F.col("p.amount") - expected).cast("decimal(12,2)").alias("difference"),
        issues.alias("issues"),
    )
    return out.filter(F.size("issues") > 0)


def lifecycle_anomalies(cat: Catalog) -> DataFrame:
    """Orders whose stage times or courier do not fit their status.

    For a status on the forward chain, every stage up to it needs its time and
    stages beyond it must have none; assigned and later orders need a courier.
    Non-null stage times must not run backwards (created, confirmed, assigned,
    dispatched, delivered). An unknown status is reported as such.
    """
    o = cat.orders("created_at", "status_id", "courier_id", *STAGE_TIME_COLUMNS.values()).alias("o")
    s = cat.table("order_statuses", ["id", "code"]).alias("s")
    j = o.join(s, F.col("o.status_id") == F.col("s.id"), "left")
    code = F.col("s.code")
    position = F.array_position(F.array(*[F.lit(c) for c in STATUS_CHAIN]), code)
    on_chain = position > 0
    pairs: list[tuple[str, Column]] = [("unknown_status", F.col("s.id").isNull())]
    for stage, column in STAGE_TIME_COLUMNS.items():
        stage_pos = STATUS_CHAIN.index(stage) + 1
        pairs.append((f"missing_{column}", on_chain & (position >= stage_pos) & F.col(f"o.{column}").isNull()))
    for stage, column in STAGE_TIME_COLUMNS.items():
        stage_pos = STATUS_CHAIN.index(stage) + 1
        pairs.append((f"early_{column}", on_chain & (position < stage_pos) & F.col(f"o.{column}").isNotNull()))
    pairs.append(("missing_courier", on_chain & (position >= STATUS_CHAIN.index("assigned") + 1) & F.col("o.courier_id").isNull()))
    times = ["created_at", *STAGE_TIME_COLUMNS.values()]
    backwards = F.lit(False)
    for a, b in zip(times[:-1], times[1:]):
        backwards = backwards | F.coalesce(F.col(f"o.{b}") < F.col(f"o.{a}"), F.lit(False))
    pairs.append(("time_order", backwards))
    out = j.select(F.col("o.id").alias("id"), code.alias("status_code"), _issues(pairs).alias("issues"))
    return out.filter(F.size("issues") > 0)

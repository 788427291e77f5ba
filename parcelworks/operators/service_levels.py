"""How long delivery stages take, and how many orders couriers carry at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.schema import STATUS_ASSIGNED, STATUS_DISPATCHED
from parcelworks.sources.tables import Catalog

# stage: the times at which it begins and ends
STAGES = {
    "confirm": ("created_at", "confirmed_at"),
    "assign": ("confirmed_at", "courier_assigned_at"),
    "dispatch": ("courier_assigned_at", "dispatched_at"),
    "deliver": ("dispatched_at", "delivered_at"),
    "total": ("created_at", "delivered_at"),
}
MINUTE = 60_000_000  # microseconds


def delivery_stage_times(cat: Catalog) -> DataFrame:
    """Per creation month and stage: orders counted, exact median and 90th percentile of the duration.

    A percentile is found in two steps, so that no task sorts a whole month: counts per
    minute of duration tell which minute holds it, then only that minute's orders are ranked.
    """
    orders = cat.orders(*dict.fromkeys(c for times in STAGES.values() for c in times))
    took = [
        F.struct(F.lit(stage).alias("stage"), (F.unix_micros(end) - F.unix_micros(begin)).alias("micros"))
        for stage, (begin, end) in STAGES.items()
    ]
    each = orders.select(F.trunc("created_at", "month").alias("month"), F.explode(F.array(*took)).alias("s"))
    each = each.select("month", "s.*").where("micros >= 0").withColumn("minute", F.floor(F.col("micros") / MINUTE))

    group = Window.partitionBy("month", "stage")
    counts = each.groupBy("month", "stage", "minute").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(
        "*", F.sum("n").over(group).alias("orders"), (F.sum("n").over(group.orderBy("minute")) - F.col("n")).alias("below")
    )
    wanted = counts.withColumn("percent", F.explode(F.array(F.lit(50), F.lit(90))))
    place = F.ceil(F.col("orders") * F.col("percent") / 100) - F.col("below")
    wanted = wanted.withColumn("place", place).where("place between 1 and n").drop("n", "below")

    ranked = each.join(wanted, ["month", "stage", "minute"]).withColumn(
        "rank", F.row_number().over(Window.partitionBy("month", "stage", "minute", "percent").orderBy("micros"))
    )
    seconds = F.col("micros") / 1_000_000
    return ranked.where("rank = place").groupBy("month", "stage").agg(
        F.first("orders").alias("orders"),
        F.max(F.when(F.col("percent") == 50, seconds)).alias("median_seconds"),
        F.max(F.when(F.col("percent") == 90, seconds)).alias("p90_seconds"),
    )


def courier_peak_load(cat: Catalog) -> DataFrame:
    """Per courier: orders carried, the most at one moment, and when that number was first reached.

    Assignments raise the load and deliveries lower it. Sums per day give the load that each
    day begins with, so running sums only ever cover one courier's day.
    """
    active = cat.lookup_ids("order_statuses", "code", [STATUS_ASSIGNED, STATUS_DISPATCHED]).select(F.col("id").alias("active"))
    orders = cat.orders("courier_id", "status_id", "courier_assigned_at", "delivered_at").where("courier_id is not null")
    carried = orders.join(active, F.col("status_id") == F.col("active"), "left").where(
        F.col("courier_assigned_at").isNotNull()
        & F.when(F.col("delivered_at").isNull(), F.col("active").isNotNull()).otherwise(F.col("delivered_at") > F.col("courier_assigned_at"))
    )
    steps = F.array(
        F.struct(F.col("courier_assigned_at").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("delivered_at").alias("at"), F.lit(-1).alias("step")),
    )
    moments = (
        carried.select("courier_id", F.explode(steps).alias("s")).select("courier_id", "s.*").where("at is not null")
        .groupBy("courier_id", F.to_date("at").alias("day"), "at")
        .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("assigned"))
    )
    earlier = Window.partitionBy("courier_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("courier_id", "day").agg(F.sum("step").alias("net"))
    days = days.select("courier_id", "day", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried_over"))
    so_far = F.sum("step").over(Window.partitionBy("courier_id", "day").orderBy("at"))
    loads = moments.withColumn("so_far", so_far).join(days, ["courier_id", "day"])
    peaks = loads.groupBy("courier_id").agg(
        F.sum("assigned").alias("orders"),
        F.max(F.struct((F.col("carried_over") + F.col("so_far")).alias("load"), (-F.unix_micros("at")).alias("before"))).alias("peak"),
    )
    couriers = cat.couriers().withColumnRenamed("id", "staff_id")
    return couriers.join(peaks, F.col("staff_id") == F.col("courier_id"), "left").select(
        F.col("staff_id").alias("courier_id"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders_carried"),
        F.coalesce("peak.load", F.lit(0)).cast("bigint").alias("peak_load"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
    )

"""Ready-made report jobs over a data folder, with the default parameters.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelworks.operators import history, management, reports, service_levels
from parcelworks.plans import defaults as d
from parcelworks.sources.tables import Catalog


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard counters as at the default time."""
    return reports.dashboard_kpis(Catalog(spark, root), d.AS_OF)


def courier_stats(spark: SparkSession, root: str) -> DataFrame:
    """Courier orders and earnings of the 30 days before the default time."""
    return reports.courier_stats(Catalog(spark, root), d.AS_OF, 30)


def status_stats(spark: SparkSession, root: str) -> DataFrame:
    """Orders per status in display order."""
    return reports.status_stats(Catalog(spark, root))


def payment_stats(spark: SparkSession, root: str) -> DataFrame:
    """Payments per method."""
    return reports.payment_stats(Catalog(spark, root))


def courier_report(spark: SparkSession, root: str) -> DataFrame:
    """Delivered-order report of the default month."""
    return reports.courier_report(Catalog(spark, root), d.REPORT_START, d.REPORT_END)


def client_rating(spark: SparkSession, root: str) -> DataFrame:
    """Client ratings as at the default time."""
    return reports.client_rating(Catalog(spark, root), d.AS_OF)


def courier_load(spark: SparkSession, root: str) -> DataFrame:
    """Current load of every working courier."""
    return reports.courier_load(Catalog(spark, root))


def least_loaded_courier(spark: SparkSession, root: str) -> DataFrame:
    """The courier dispatch would choose now."""
    return reports.least_loaded_courier(Catalog(spark, root))


def courier_open_orders(spark: SparkSession, root: str) -> DataFrame:
    """Open orders of every courier."""
    return reports.courier_open_orders(Catalog(spark, root))


def client_lifetime_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime order count and spend of every client."""
    return reports.client_lifetime_totals(Catalog(spark, root))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Goods total of every order recomputed from its lines."""
    return reports.order_totals(Catalog(spark, root))


def facet_counts(spark: SparkSession, root: str) -> DataFrame:
    """Order-list sidebar counts without active filters."""
    return reports.facet_counts(Catalog(spark, root))


def date_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Year, month and day drill-down of order creation."""
    return reports.date_drilldown(Catalog(spark, root))


def delivery_stage_times(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of every delivery stage, month by month."""
    return service_levels.delivery_stage_times(Catalog(spark, root))


def courier_peak_load(spark: SparkSession, root: str) -> DataFrame:
    """The most orders each courier carried at once."""
    return service_levels.courier_peak_load(Catalog(spark, root))


def client_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every client account's details."""
    return history.client_history(Catalog(spark, root))


def client_debts(spark: SparkSession, root: str) -> DataFrame:
    """Clients that owe money for delivered orders."""
    return management.client_debts(Catalog(spark, root))


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and revenue per product and month."""
    return management.product_sales(Catalog(spark, root))


def order_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Orders waiting in each stage at the end of every day."""
    return management.order_backlog(Catalog(spark, root))


def delivery_price_audit(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries' prices by real distance and weight against what was charged."""
    return management.delivery_price_audit(Catalog(spark, root))


JOBS = (
    "client_debts",
    "product_sales",
    "order_backlog",
    "delivery_price_audit",
    "delivery_stage_times",
    "courier_peak_load",
    "client_history",
    "dashboard_kpis",
    "courier_stats",
    "status_stats",
    "payment_stats",
    "courier_report",
    "client_rating",
    "courier_load",
    "least_loaded_courier",
    "courier_open_orders",
    "client_lifetime_totals",
    "order_totals",
    "facet_counts",
    "date_drilldown",
)

"""Ready-made search, filter and listing jobs with the default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelworks.operators import search
from parcelworks.plans import defaults as d
from parcelworks.sources.tables import Catalog

DEFAULT_ORDER_SEARCH = search.OrderSearch(
    client_text=d.ORDER_CLIENT_TEXT,
    status_code=d.SEARCH_STATUS,
    date_from=d.SEARCH_FROM,
    date_to=d.SEARCH_TO,
    courier_id=None,
)


def search_orders(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders of December 2026 whose client matches the default text."""
    return search.search_orders(Catalog(spark, root), DEFAULT_ORDER_SEARCH)


def order_search_page(spark: SparkSession, root: str) -> DataFrame:
    """The default page of the default order search."""
    return search.order_search_page(Catalog(spark, root), DEFAULT_ORDER_SEARCH, d.SEARCH_PAGE, d.PAGE_SIZE)


def search_clients(spark: SparkSession, root: str) -> DataFrame:
    """Client list search with the default text."""
    return search.search_clients(Catalog(spark, root), d.CLIENT_TEXT)


def search_users(spark: SparkSession, root: str) -> DataFrame:
    """Staff list search with the default text."""
    return search.search_users(Catalog(spark, root), d.USER_TEXT)


def search_products(spark: SparkSession, root: str) -> DataFrame:
    """Product search with the default text."""
    return search.search_products(Catalog(spark, root), d.PRODUCT_TEXT)


def search_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Address search with the default text."""
    return search.search_addresses(Catalog(spark, root), d.ADDRESS_TEXT)


def search_terms(spark: SparkSession, root: str) -> DataFrame:
    """Admin multi-term order search with the default query."""
    return search.search_terms(Catalog(spark, root), d.TERMS_QUERY)


def filter_values(spark: SparkSession, root: str) -> DataFrame:
    """Admin equality filters with the default values."""
    return search.filter_values(Catalog(spark, root), d.FILTER_STATUS, d.FILTER_METHOD, d.FILTER_COURIER)


def filter_period(spark: SparkSession, root: str) -> DataFrame:
    """Admin date presets as at the default time."""
    return search.filter_period(Catalog(spark, root), d.AS_OF)


def list_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Products by price descending, then name."""
    return search.list_sorted(Catalog(spark, root), [("price", "desc"), ("name", "asc")])


def recent_orders(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest orders for the dashboard."""
    return search.recent_orders(Catalog(spark, root), d.RECENT_N)


JOBS = (
    "search_orders",
    "order_search_page",
    "search_clients",
    "search_users",
    "search_products",
    "search_addresses",
    "search_terms",
    "filter_values",
    "filter_period",
    "list_sorted",
    "recent_orders",
)

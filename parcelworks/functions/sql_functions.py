"""SQL-callable functions: the client rating and the courier report.

``register_sql_functions`` creates temporary views over a catalog's tables
(orders with repeated rows once) and two SQL functions on them:

* ``client_rating(client_id, as_of)`` returns ``decimal(4,2)``;
* ``courier_report(start_date, end_date)`` returns the courier report table.

Spark decorrelates the subqueries of the rating into grouped aggregates joined
on the client id, so applying it to a whole table is a set-based plan.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from parcelworks.sources.tables import Catalog

VIEW_PREFIX = "pw_"

CLIENT_RATING_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION client_rating(cid BIGINT, as_of TIMESTAMP)
RETURNS DECIMAL(4,2)
RETURN CASE WHEN cid IS NULL THEN CAST(NULL AS DECIMAL(4,2)) ELSE CAST(round(least(
    CAST(0.3 AS DECIMAL(2,1)) * (SELECT count(*) FROM pw_orders o WHERE o.client_id = cid AND o.created_at >= as_of - INTERVAL 1 YEAR)
  + CAST(1.2 AS DECIMAL(2,1)) * coalesce(
      (SELECT CAST((200 * sum(r.rating) + count(*)) div (2 * count(*)) AS DECIMAL(20,0)) / 100
         FROM pw_reviews r JOIN pw_orders o ON r.order_id = o.id WHERE o.client_id = cid),
      CAST(5 AS DECIMAL(4,2)))
  + CAST(0.5 AS DECIMAL(2,1)) * (SELECT count(*) FROM pw_orders o WHERE o.client_id = cid AND o.created_at >= as_of - INTERVAL 1 MONTH),
  CAST(10 AS DECIMAL(4,2))), 2) AS DECIMAL(4,2)) END
"""

COURIER_REPORT_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION courier_report(start_date DATE, end_date DATE)
RETURNS TABLE (courier_id BIGINT, courier_name STRING, total_deliveries BIGINT, avg_delivery_seconds DOUBLE,
               total_earnings DECIMAL(20,2), success_rate DECIMAL(5,2))
RETURN
SELECT s.id AS courier_id, s.full_name AS courier_name, count(*) AS total_deliveries,
       avg((unix_micros(o.delivered_at) - unix_micros(o.courier_assigned_at)) / 1000000.0D) AS avg_delivery_seconds,
       CAST(sum(o.delivery_cost) AS DECIMAL(20,2)) AS total_earnings,
       CAST(CAST((20000 * count_if(o.delivered_at <= o.created_at + INTERVAL 2 HOURS) + count(*)) div (2 * count(*)) AS DECIMAL(20,0)) / 100 AS DECIMAL(5,2)) AS success_rate
FROM pw_orders o JOIN pw_staff s ON o.courier_id = s.id
WHERE o.status_id IN (SELECT id FROM pw_order_statuses WHERE code = 'delivered')
  AND s.role_id IN (SELECT id FROM pw_staff_roles WHERE name = 'courier')
  AND o.delivered_at >= CAST(start_date AS TIMESTAMP)
  AND o.delivered_at <= CAST(end_date AS TIMESTAMP)
GROUP BY s.id, s.full_name
"""


def register_views(cat: Catalog) -> None:
    """Temporary views ``pw_<table>`` over the catalog (orders with repeated rows once)."""
    orders = cat.table("delivery_orders")
    if not cat.clean:
        # Copies are identical, so one row per id; this form lets each
        # subquery read only the columns it uses.
        orders = orders.dropDuplicates(["id"])
    orders.createOrReplaceTempView(f"{VIEW_PREFIX}orders")
    for name in ("reviews", "staff", "staff_roles", "order_statuses", "client_accounts"):
        cat.table(name).createOrReplaceTempView(f"{VIEW_PREFIX}{name}")


def register_sql_functions(spark: SparkSession, cat: Catalog) -> None:
    """Register ``client_rating`` and ``courier_report`` for SQL use in this session."""
    register_views(cat)
    spark.sql(CLIENT_RATING_SQL)
    spark.sql(COURIER_REPORT_SQL)

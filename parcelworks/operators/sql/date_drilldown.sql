-- Years, months and days of order creation that hold orders.
WITH o AS (SELECT DISTINCT id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d FROM delivery_orders)
SELECT 'year' AS level, CAST(date_trunc('year', d) AS DATE) AS period, count(*) AS order_count FROM o GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', d) AS DATE), count(*) FROM o GROUP BY 2
UNION ALL
SELECT 'day', d, count(*) FROM o GROUP BY 2

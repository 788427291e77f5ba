-- Median and 90th percentile of each stage's duration, by creation month; never interpolated.
WITH o AS (SELECT DISTINCT * FROM delivery_orders),
s AS (
  SELECT created_at, 'confirm' AS stage, created_at AS a, confirmed_at AS b FROM o
  UNION ALL SELECT created_at, 'assign', confirmed_at, courier_assigned_at FROM o
  UNION ALL SELECT created_at, 'dispatch', courier_assigned_at, dispatched_at FROM o
  UNION ALL SELECT created_at, 'deliver', dispatched_at, delivered_at FROM o
  UNION ALL SELECT created_at, 'total', created_at, delivered_at FROM o)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, stage, count(*) AS orders,
  quantile_disc(epoch_us(b) - epoch_us(a), 0.5) / 1e6 AS median_seconds,
  quantile_disc(epoch_us(b) - epoch_us(a), 0.9) / 1e6 AS p90_seconds
FROM s WHERE b >= a GROUP BY 1, 2

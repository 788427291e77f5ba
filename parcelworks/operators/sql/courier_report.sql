-- Delivered orders with 2026-12-01 00:00 <= delivered_at <= 2026-12-31 00:00 UTC, per courier.
WITH o AS (SELECT DISTINCT id, status_id, courier_id, created_at, courier_assigned_at, delivered_at, delivery_cost
           FROM delivery_orders),
d AS (
  SELECT o.* FROM o
  WHERE o.status_id IN (SELECT id FROM order_statuses WHERE code = 'delivered')
    AND (o.delivered_at AT TIME ZONE 'UTC') BETWEEN TIMESTAMP '2026-12-01 00:00:00' AND TIMESTAMP '2026-12-31 00:00:00'
)
SELECT s.id AS courier_id, s.full_name AS courier_name, count(*) AS total_deliveries,
       avg(epoch(d.delivered_at) - epoch(d.courier_assigned_at)) AS avg_delivery_seconds,
       CAST(sum(d.delivery_cost) AS DECIMAL(20,2)) AS total_earnings,
       CAST(((20000 * count(*) FILTER (WHERE d.delivered_at <= d.created_at + INTERVAL 2 HOUR) + count(*)) // (2 * count(*))) / 100 AS DECIMAL(5,2)) AS success_rate
FROM d JOIN staff s ON d.courier_id = s.id
WHERE s.role_id IN (SELECT id FROM staff_roles WHERE name = 'courier')
GROUP BY s.id, s.full_name

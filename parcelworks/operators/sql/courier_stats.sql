-- Orders created in the 30 days before 2026-12-31 23:59:59 UTC, per courier.
WITH o AS (SELECT DISTINCT id, courier_id, created_at, delivery_cost FROM delivery_orders)
SELECT s.id AS courier_id, s.full_name AS courier_name,
       count(*) AS total_deliveries, CAST(sum(o.delivery_cost) AS DECIMAL(20,2)) AS total_earnings
FROM o JOIN staff s ON o.courier_id = s.id
WHERE s.role_id IN (SELECT id FROM staff_roles WHERE name = 'courier')
  AND (o.created_at AT TIME ZONE 'UTC') >= TIMESTAMP '2026-12-31 23:59:59' - INTERVAL 30 DAY
GROUP BY s.id, s.full_name

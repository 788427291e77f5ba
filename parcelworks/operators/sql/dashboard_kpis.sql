-- Dashboard counters as at 2026-12-31 23:59:59 UTC.
WITH o AS (SELECT DISTINCT * FROM delivery_orders)
SELECT
  (SELECT count(*) FROM o) AS total_orders,
  (SELECT count(*) FROM o WHERE status_id IN (SELECT id FROM order_statuses WHERE code = 'created')) AS pending_orders,
  (SELECT count(*) FROM staff WHERE status = 'works'
     AND role_id IN (SELECT id FROM staff_roles WHERE name = 'courier')) AS active_couriers,
  (SELECT count(*) FROM o WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) = DATE '2026-12-31') AS today_orders

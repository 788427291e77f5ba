-- Delete check of every fired staff member.
WITH o AS (SELECT DISTINCT id, courier_id, status_id FROM delivery_orders),
open_n AS (SELECT courier_id, count(*) AS n FROM o
           WHERE courier_id IS NOT NULL AND status_id NOT IN (SELECT id FROM order_statuses WHERE code IN ('delivered', 'cancelled'))
           GROUP BY courier_id),
r AS (SELECT DISTINCT id FROM staff WHERE status = 'fired'),
k AS (
  SELECT r.id AS staff_id,
    (NOT EXISTS (SELECT 1 FROM staff_roles WHERE name = 'courier'))
      OR coalesce((SELECT role_id FROM staff s WHERE s.id = r.id LIMIT 1) IN (SELECT id FROM staff_roles WHERE name = 'courier'), false) AS is_courier
  FROM r
)
SELECT k.staff_id, k.is_courier, CASE WHEN k.is_courier THEN coalesce(open_n.n, 0) ELSE 0 END AS open_orders,
       k.is_courier AND coalesce(open_n.n, 0) > 0 AS blocked
FROM k LEFT JOIN open_n ON k.staff_id = open_n.courier_id

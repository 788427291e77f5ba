-- Per courier, orders not delivered or cancelled.
WITH o AS (SELECT DISTINCT id, courier_id, status_id FROM delivery_orders)
SELECT s.id AS courier_id,
       (SELECT count(*) FROM o WHERE o.courier_id = s.id
          AND o.status_id NOT IN (SELECT id FROM order_statuses WHERE code IN ('delivered', 'cancelled'))) AS open_orders
FROM staff s
WHERE s.role_id IN (SELECT id FROM staff_roles WHERE name = 'courier')

-- Working couriers and their assigned or dispatched orders.
WITH o AS (SELECT DISTINCT id, courier_id, status_id FROM delivery_orders)
SELECT s.id AS courier_id, s.hire_date,
       (SELECT count(*) FROM o WHERE o.courier_id = s.id
          AND o.status_id IN (SELECT id FROM order_statuses WHERE code IN ('assigned', 'dispatched'))) AS load
FROM staff s
WHERE s.status = 'works' AND s.role_id IN (SELECT id FROM staff_roles WHERE name = 'courier')

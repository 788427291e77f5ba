-- Orders per status, payment method and courier.
WITH o AS (SELECT DISTINCT id, status_id, payment_method_id, courier_id FROM delivery_orders)
SELECT 'status' AS facet, o.status_id AS value_id, (SELECT name FROM order_statuses s WHERE s.id = o.status_id) AS label, count(*) AS n
FROM o GROUP BY o.status_id
UNION ALL
SELECT 'payment_method', o.payment_method_id, (SELECT name FROM payment_methods m WHERE m.id = o.payment_method_id), count(*)
FROM o GROUP BY o.payment_method_id
UNION ALL
SELECT 'courier', o.courier_id, (SELECT full_name FROM staff s WHERE s.id = o.courier_id), count(*)
FROM o GROUP BY o.courier_id

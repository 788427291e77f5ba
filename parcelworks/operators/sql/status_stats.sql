-- Orders per status, statuses without orders included.
WITH o AS (SELECT DISTINCT id, status_id FROM delivery_orders)
SELECT s.id AS status_id, s.code, s.name, s.sort_order,
       (SELECT count(*) FROM o WHERE o.status_id = s.id) AS order_count
FROM order_statuses s

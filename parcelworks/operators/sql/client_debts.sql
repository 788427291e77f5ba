-- Clients that owe money for delivered orders.
WITH o AS (
  SELECT DISTINCT id, client_id, created_at, order_total + delivery_cost AS price FROM delivery_orders
  WHERE status_id IN (SELECT id FROM order_statuses WHERE code = 'delivered')
), p AS (SELECT order_id, amount, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status FROM payments),
due AS (
  SELECT o.*, price - coalesce((SELECT sum(amount) FROM p WHERE p.order_id = o.id AND p.status = 'paid'), 0) AS due FROM o
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.order_id = o.id AND p.status = 'refunded')
)
SELECT client_id, count(*) AS orders_owed, CAST(sum(due) AS DECIMAL(20,2)) AS amount_owed, min(created_at) AS oldest_order_at
FROM due WHERE due > 0 GROUP BY client_id

-- Stored and recomputed goods total of every order.
WITH o AS (SELECT DISTINCT id, order_total FROM delivery_orders),
s AS (SELECT order_id, sum(quantity * price_at_order) AS t FROM order_items GROUP BY order_id)
SELECT o.id AS order_id, o.order_total AS old_total, CAST(coalesce(s.t, 0) AS DECIMAL(20,2)) AS new_total,
       CAST(coalesce(s.t, 0) - o.order_total AS DECIMAL(21,2)) AS difference
FROM o LEFT JOIN s ON o.id = s.order_id

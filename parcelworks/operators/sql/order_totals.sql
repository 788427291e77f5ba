-- Goods total of every order from its lines.
WITH o AS (SELECT DISTINCT id FROM delivery_orders)
SELECT o.id AS order_id,
       (SELECT count(*) FROM order_items i WHERE i.order_id = o.id) AS line_count,
       CAST(coalesce((SELECT sum(quantity * price_at_order) FROM order_items i WHERE i.order_id = o.id), 0) AS DECIMAL(20,2)) AS items_total
FROM o

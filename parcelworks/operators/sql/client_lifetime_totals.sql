-- Lifetime orders and spend per client.
WITH o AS (SELECT DISTINCT id, client_id, order_total, delivery_cost FROM delivery_orders)
SELECT c.id AS client_id,
       (SELECT count(*) FROM o WHERE o.client_id = c.id) AS total_orders,
       CAST(coalesce((SELECT sum(order_total + delivery_cost) FROM o WHERE o.client_id = c.id), 0) AS DECIMAL(20,2)) AS total_spent
FROM client_accounts c

-- Orders, units and revenue per product and month.
WITH o AS (
  SELECT DISTINCT id, created_at FROM delivery_orders
  WHERE coalesce(status_id, -1) NOT IN (SELECT id FROM order_statuses WHERE code IN ('cancelled', 'returned'))
)
SELECT i.product_id, CAST(date_trunc('month', o.created_at) AS DATE) AS month, count(DISTINCT o.id) AS orders,
       CAST(sum(i.quantity) AS BIGINT) AS units, CAST(sum(i.quantity * i.price_at_order) AS DECIMAL(20,2)) AS revenue
FROM order_items i JOIN o ON i.order_id = o.id
WHERE i.product_id IN (SELECT id FROM products)
GROUP BY ALL

-- Outcome of every order-line insert request.
WITH r AS (SELECT DISTINCT event_id, item_id, order_id, product_id, quantity FROM change_feed WHERE topic = 'order_item' AND op = 'insert')
SELECT r.event_id, r.item_id, r.order_id, r.product_id, CAST(coalesce(r.quantity, 1) AS INTEGER) AS quantity, p.price AS price_at_order,
       CASE WHEN r.order_id IS NULL OR r.order_id NOT IN (SELECT id FROM delivery_orders) THEN 'unknown_order'
            WHEN p.id IS NULL THEN 'unknown_product'
            WHEN coalesce(r.quantity, 1) NOT BETWEEN 1 AND 32767 THEN 'bad_quantity' ELSE 'added' END AS outcome
FROM r LEFT JOIN products p ON r.product_id = p.id

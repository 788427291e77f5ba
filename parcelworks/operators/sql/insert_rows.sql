-- Accepted new order lines of the change feed inserted with new ids after the current maximum, in event order.
WITH r AS (SELECT DISTINCT event_id, order_id, product_id, quantity FROM change_feed WHERE topic = 'order_item' AND op = 'insert'),
ok AS (
  SELECT r.event_id FROM r JOIN products p ON r.product_id = p.id
  WHERE r.order_id IN (SELECT id FROM delivery_orders) AND coalesce(r.quantity, 1) >= 1
)
SELECT event_id AS row, (SELECT max(id) FROM order_items) + row_number() OVER (ORDER BY event_id) AS id,
       'inserted' AS outcome, CAST([] AS VARCHAR[]) AS errors
FROM ok

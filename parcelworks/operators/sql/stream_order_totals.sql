-- Goods totals of the orders touched by applied line events, each line's events applied one at a time.
WITH RECURSIVE
e AS (SELECT DISTINCT event_id, event_ts, op, item_id, order_id, product_id, quantity FROM change_feed
      WHERE topic = 'order_item' AND op IN ('insert', 'update', 'delete') AND item_id IS NOT NULL),
k AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.item_id ORDER BY e.event_ts, e.event_id) AS rn, p.price AS product_price,
         (e.op = 'insert' AND e.order_id IN (SELECT id FROM delivery_orders) AND p.id IS NOT NULL AND coalesce(e.quantity, 1) >= 1) AS good_insert
  FROM e LEFT JOIN products p ON e.product_id = p.id
),
walk AS (
  SELECT i.item_id, 0 AS rn, oi.id IS NOT NULL AS present, oi.order_id AS line_order, CAST(oi.quantity AS INTEGER) AS qty, oi.price_at_order AS price,
         CAST(NULL AS BIGINT) AS touched_order
  FROM (SELECT DISTINCT item_id FROM k) i LEFT JOIN order_items oi ON oi.id = i.item_id
  UNION ALL
  SELECT w.item_id, k.rn,
    CASE WHEN k.good_insert THEN true WHEN k.op = 'delete' AND w.present THEN false ELSE w.present END,
    CASE WHEN k.good_insert THEN k.order_id ELSE w.line_order END,
    CASE WHEN k.good_insert THEN coalesce(k.quantity, 1) WHEN k.op = 'update' AND w.present AND k.quantity >= 1 THEN k.quantity ELSE w.qty END,
    CASE WHEN k.good_insert THEN k.product_price ELSE w.price END,
    CASE WHEN k.good_insert THEN k.order_id
         WHEN k.op = 'update' AND w.present AND k.quantity >= 1 THEN w.line_order
         WHEN k.op = 'delete' AND w.present THEN w.line_order END
  FROM walk w JOIN k ON k.item_id = w.item_id AND k.rn = w.rn + 1
),
touched AS (SELECT DISTINCT touched_order AS order_id FROM walk WHERE touched_order IN (SELECT id FROM delivery_orders)),
final AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY rn DESC) = 1),
lines AS (
  SELECT order_id, quantity AS qty, price_at_order AS price FROM order_items WHERE id NOT IN (SELECT item_id FROM final)
  UNION ALL SELECT line_order, qty, price FROM final WHERE present
)
SELECT t.order_id, CAST(coalesce((SELECT sum(qty * price) FROM lines l WHERE l.order_id = t.order_id), 0) AS DECIMAL(20,2)) AS order_total
FROM touched t

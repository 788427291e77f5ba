-- Rows written per table by the nightly batch: unchanged tables as stored, orders once per id, order lines after
-- the line events (each line's events applied one at a time), and one archive row per deactivating client update.
WITH RECURSIVE
e AS (SELECT DISTINCT event_id, event_ts, op, item_id, order_id, product_id, quantity FROM change_feed
      WHERE topic = 'order_item' AND op IN ('insert', 'update', 'delete') AND item_id IS NOT NULL),
k AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.item_id ORDER BY e.event_ts, e.event_id) AS rn,
         (e.op = 'insert' AND e.order_id IN (SELECT id FROM delivery_orders) AND p.id IS NOT NULL AND coalesce(e.quantity, 1) >= 1) AS good_insert
  FROM e LEFT JOIN products p ON e.product_id = p.id
),
walk AS (
  SELECT i.item_id, 0 AS rn, oi.id IS NOT NULL AS present
  FROM (SELECT DISTINCT item_id FROM k) i LEFT JOIN order_items oi ON oi.id = i.item_id
  UNION ALL
  SELECT w.item_id, k.rn, CASE WHEN k.good_insert THEN true WHEN k.op = 'delete' AND w.present THEN false ELSE w.present END
  FROM walk w JOIN k ON k.item_id = w.item_id AND k.rn = w.rn + 1
),
final AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY rn DESC) = 1),
ce AS (SELECT DISTINCT event_id, event_ts, client_id, new_status FROM change_feed
       WHERE topic = 'client' AND op = 'update' AND client_id IN (SELECT id FROM client_accounts)),
cs AS (SELECT ce.*, lag(new_status) OVER (PARTITION BY client_id ORDER BY event_ts, event_id) AS p_status,
              row_number() OVER (PARTITION BY client_id ORDER BY event_ts, event_id) AS rn FROM ce),
archived AS (
  SELECT cs.event_id FROM cs JOIN client_accounts c ON cs.client_id = c.id
  WHERE cs.new_status = 'inactive' AND coalesce((CASE WHEN cs.rn = 1 THEN c.status ELSE cs.p_status END) <> 'inactive', true)
)
SELECT 'staff_roles' AS table_name, count(*) AS rows_written FROM staff_roles
UNION ALL SELECT 'order_statuses', count(*) FROM order_statuses
UNION ALL SELECT 'payment_methods', count(*) FROM payment_methods
UNION ALL SELECT 'staff', count(*) FROM staff
UNION ALL SELECT 'addresses', count(*) FROM addresses
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'delivery_orders', count(*) FROM (SELECT DISTINCT id FROM delivery_orders)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items WHERE id NOT IN (SELECT item_id FROM final))
                              + (SELECT count(*) FROM final WHERE present)
UNION ALL SELECT 'client_accounts', count(*) FROM client_accounts
UNION ALL SELECT 'clients_archive', count(*) FROM archived

-- Rows each table would lose by deleting the blocked client accounts.
WITH c AS (SELECT DISTINCT id FROM client_accounts WHERE status = 'blocked'),
o AS (SELECT DISTINCT id FROM delivery_orders WHERE client_id IN (SELECT id FROM c))
SELECT 'client_accounts' AS table_name, (SELECT count(*) FROM c) AS rows
UNION ALL SELECT 'delivery_orders', (SELECT count(*) FROM o)
UNION ALL SELECT 'order_items', (SELECT count(DISTINCT id) FROM order_items WHERE order_id IN (SELECT id FROM o))
UNION ALL SELECT 'payments', (SELECT count(DISTINCT id) FROM payments WHERE order_id IN (SELECT id FROM o))
UNION ALL SELECT 'reviews', (SELECT count(DISTINCT id) FROM reviews WHERE order_id IN (SELECT id FROM o))

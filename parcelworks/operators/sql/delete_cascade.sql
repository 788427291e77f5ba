-- Rows removed by deleting the blocked client accounts.
WITH c AS (SELECT DISTINCT id FROM client_accounts WHERE status = 'blocked'),
o AS (SELECT DISTINCT id FROM delivery_orders WHERE client_id IN (SELECT id FROM c))
SELECT 'client_accounts' AS table_name, id FROM c
UNION ALL SELECT 'delivery_orders', id FROM o
UNION ALL SELECT DISTINCT 'order_items', id FROM order_items WHERE order_id IN (SELECT id FROM o)
UNION ALL SELECT DISTINCT 'payments', id FROM payments WHERE order_id IN (SELECT id FROM o)
UNION ALL SELECT DISTINCT 'reviews', id FROM reviews WHERE order_id IN (SELECT id FROM o)

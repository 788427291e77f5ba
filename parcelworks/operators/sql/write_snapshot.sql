-- Rows written per table: every stored row, orders with identical repeats once.
SELECT 'staff_roles' AS table_name, count(*) AS rows_written FROM staff_roles
UNION ALL SELECT 'order_statuses', count(*) FROM order_statuses
UNION ALL SELECT 'payment_methods', count(*) FROM payment_methods
UNION ALL SELECT 'staff', count(*) FROM staff
UNION ALL SELECT 'client_accounts', count(*) FROM client_accounts
UNION ALL SELECT 'addresses', count(*) FROM addresses
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'delivery_orders', count(*) FROM (SELECT DISTINCT * FROM delivery_orders)
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'reviews', count(*) FROM reviews

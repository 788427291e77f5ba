-- Violation counts per unique key and per foreign key.
SELECT 'unique' AS check, 'staff_roles' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM staff_roles GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS check, 'order_statuses' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM order_statuses GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS check, 'payment_methods' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM payment_methods GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS check, 'staff' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM staff GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS check, 'client_accounts' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM client_accounts GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS check, 'addresses' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM addresses GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS check, 'products' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM products GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS check, 'delivery_orders' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM delivery_orders GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS check, 'order_items' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM order_items GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS check, 'payments' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM payments GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS check, 'reviews' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM reviews GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS check, 'staff_roles' AS table_name, 'name' AS column_name, (SELECT count(*) FROM (SELECT name FROM staff_roles GROUP BY name HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS check, 'order_statuses' AS table_name, 'code' AS column_name, (SELECT count(*) FROM (SELECT code FROM order_statuses GROUP BY code HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS check, 'payment_methods' AS table_name, 'code' AS column_name, (SELECT count(*) FROM (SELECT code FROM payment_methods GROUP BY code HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS check, 'staff' AS table_name, 'login' AS column_name, (SELECT count(*) FROM (SELECT login FROM staff GROUP BY login HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS check, 'client_accounts' AS table_name, 'email' AS column_name, (SELECT count(*) FROM (SELECT email FROM client_accounts GROUP BY email HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS check, 'payments' AS table_name, 'order_id' AS column_name, (SELECT count(*) FROM (SELECT order_id FROM payments GROUP BY order_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'unique' AS check, 'reviews' AS table_name, 'order_id' AS column_name, (SELECT count(*) FROM (SELECT order_id FROM reviews GROUP BY order_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'foreign_key', 'staff', 'role_id', (SELECT count(*) FROM (SELECT DISTINCT id, role_id FROM staff WHERE role_id IS NOT NULL AND role_id NOT IN (SELECT id FROM staff_roles)))
UNION ALL
SELECT 'foreign_key', 'delivery_orders', 'courier_id', (SELECT count(*) FROM (SELECT DISTINCT id, courier_id FROM delivery_orders WHERE courier_id IS NOT NULL AND courier_id NOT IN (SELECT id FROM staff)))
UNION ALL
SELECT 'foreign_key', 'delivery_orders', 'client_id', (SELECT count(*) FROM (SELECT DISTINCT id, client_id FROM delivery_orders WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM client_accounts)))
UNION ALL
SELECT 'foreign_key', 'delivery_orders', 'delivery_address_id', (SELECT count(*) FROM (SELECT DISTINCT id, delivery_address_id FROM delivery_orders WHERE delivery_address_id IS NOT NULL AND delivery_address_id NOT IN (SELECT id FROM addresses)))
UNION ALL
SELECT 'foreign_key', 'delivery_orders', 'pickup_address_id', (SELECT count(*) FROM (SELECT DISTINCT id, pickup_address_id FROM delivery_orders WHERE pickup_address_id IS NOT NULL AND pickup_address_id NOT IN (SELECT id FROM addresses)))
UNION ALL
SELECT 'foreign_key', 'delivery_orders', 'status_id', (SELECT count(*) FROM (SELECT DISTINCT id, status_id FROM delivery_orders WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT id FROM order_statuses)))
UNION ALL
SELECT 'foreign_key', 'delivery_orders', 'payment_method_id', (SELECT count(*) FROM (SELECT DISTINCT id, payment_method_id FROM delivery_orders WHERE payment_method_id IS NOT NULL AND payment_method_id NOT IN (SELECT id FROM payment_methods)))
UNION ALL
SELECT 'foreign_key', 'payments', 'payment_method_id', (SELECT count(*) FROM (SELECT DISTINCT id, payment_method_id FROM payments WHERE payment_method_id IS NOT NULL AND payment_method_id NOT IN (SELECT id FROM payment_methods)))
UNION ALL
SELECT 'foreign_key', 'order_items', 'product_id', (SELECT count(*) FROM (SELECT DISTINCT id, product_id FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)))
UNION ALL
SELECT 'foreign_key', 'order_items', 'order_id', (SELECT count(*) FROM (SELECT DISTINCT id, order_id FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM delivery_orders)))
UNION ALL
SELECT 'foreign_key', 'payments', 'order_id', (SELECT count(*) FROM (SELECT DISTINCT id, order_id FROM payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM delivery_orders)))
UNION ALL
SELECT 'foreign_key', 'reviews', 'order_id', (SELECT count(*) FROM (SELECT DISTINCT id, order_id FROM reviews WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM delivery_orders)))

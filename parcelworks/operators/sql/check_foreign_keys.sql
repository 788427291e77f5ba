-- Orphan references of the twelve foreign keys.
SELECT DISTINCT 'staff' AS table_name, 'role_id' AS column_name, id AS row_id, role_id AS missing_id FROM staff WHERE role_id IS NOT NULL AND role_id NOT IN (SELECT id FROM staff_roles)
UNION ALL
SELECT DISTINCT 'delivery_orders' AS table_name, 'courier_id' AS column_name, id AS row_id, courier_id AS missing_id FROM delivery_orders WHERE courier_id IS NOT NULL AND courier_id NOT IN (SELECT id FROM staff)
UNION ALL
SELECT DISTINCT 'delivery_orders' AS table_name, 'client_id' AS column_name, id AS row_id, client_id AS missing_id FROM delivery_orders WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM client_accounts)
UNION ALL
SELECT DISTINCT 'delivery_orders' AS table_name, 'delivery_address_id' AS column_name, id AS row_id, delivery_address_id AS missing_id FROM delivery_orders WHERE delivery_address_id IS NOT NULL AND delivery_address_id NOT IN (SELECT id FROM addresses)
UNION ALL
SELECT DISTINCT 'delivery_orders' AS table_name, 'pickup_address_id' AS column_name, id AS row_id, pickup_address_id AS missing_id FROM delivery_orders WHERE pickup_address_id IS NOT NULL AND pickup_address_id NOT IN (SELECT id FROM addresses)
UNION ALL
SELECT DISTINCT 'delivery_orders' AS table_name, 'status_id' AS column_name, id AS row_id, status_id AS missing_id FROM delivery_orders WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT id FROM order_statuses)
UNION ALL
SELECT DISTINCT 'delivery_orders' AS table_name, 'payment_method_id' AS column_name, id AS row_id, payment_method_id AS missing_id FROM delivery_orders WHERE payment_method_id IS NOT NULL AND payment_method_id NOT IN (SELECT id FROM payment_methods)
UNION ALL
SELECT DISTINCT 'payments' AS table_name, 'payment_method_id' AS column_name, id AS row_id, payment_method_id AS missing_id FROM payments WHERE payment_method_id IS NOT NULL AND payment_method_id NOT IN (SELECT id FROM payment_methods)
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, 'product_id' AS column_name, id AS row_id, product_id AS missing_id FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, 'order_id' AS column_name, id AS row_id, order_id AS missing_id FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM delivery_orders)
UNION ALL
SELECT DISTINCT 'payments' AS table_name, 'order_id' AS column_name, id AS row_id, order_id AS missing_id FROM payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM delivery_orders)
UNION ALL
SELECT DISTINCT 'reviews' AS table_name, 'order_id' AS column_name, id AS row_id, order_id AS missing_id FROM reviews WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM delivery_orders)

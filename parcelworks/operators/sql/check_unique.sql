-- Values held by more than one row of a primary or unique key.
SELECT 'staff_roles' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM staff_roles GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'order_statuses' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM order_statuses GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'payment_methods' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM payment_methods GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'staff' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM staff GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'client_accounts' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM client_accounts GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'addresses' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM addresses GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'products' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM products GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'delivery_orders' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM delivery_orders GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'order_items' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM order_items GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'payments' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM payments GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'reviews' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM reviews GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'staff_roles' AS table_name, 'name' AS key_column, CAST(name AS VARCHAR) AS key_value, count(*) AS n FROM staff_roles GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'order_statuses' AS table_name, 'code' AS key_column, CAST(code AS VARCHAR) AS key_value, count(*) AS n FROM order_statuses GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'payment_methods' AS table_name, 'code' AS key_column, CAST(code AS VARCHAR) AS key_value, count(*) AS n FROM payment_methods GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'staff' AS table_name, 'login' AS key_column, CAST(login AS VARCHAR) AS key_value, count(*) AS n FROM staff GROUP BY login HAVING count(*) > 1
UNION ALL
SELECT 'client_accounts' AS table_name, 'email' AS key_column, CAST(email AS VARCHAR) AS key_value, count(*) AS n FROM client_accounts GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'payments' AS table_name, 'order_id' AS key_column, CAST(order_id AS VARCHAR) AS key_value, count(*) AS n FROM payments GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'reviews' AS table_name, 'order_id' AS key_column, CAST(order_id AS VARCHAR) AS key_value, count(*) AS n FROM reviews GROUP BY order_id HAVING count(*) > 1

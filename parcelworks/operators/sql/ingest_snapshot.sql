-- Per table: rows read, identical copies dropped, rows quarantined (conflicting id, several per order, or a
-- reference to no kept parent row, parents first) and rows kept.
WITH d_staff_roles AS (SELECT DISTINCT * FROM staff_roles),
k_staff_roles AS (SELECT * FROM d_staff_roles WHERE id NOT IN (SELECT id FROM d_staff_roles GROUP BY id HAVING count(*) > 1)),
d_order_statuses AS (SELECT DISTINCT * FROM order_statuses),
k_order_statuses AS (SELECT * FROM d_order_statuses WHERE id NOT IN (SELECT id FROM d_order_statuses GROUP BY id HAVING count(*) > 1)),
d_payment_methods AS (SELECT DISTINCT * FROM payment_methods),
k_payment_methods AS (SELECT * FROM d_payment_methods WHERE id NOT IN (SELECT id FROM d_payment_methods GROUP BY id HAVING count(*) > 1)),
d_staff AS (SELECT DISTINCT * FROM staff),
k_staff AS (SELECT * FROM d_staff WHERE id NOT IN (SELECT id FROM d_staff GROUP BY id HAVING count(*) > 1)
    AND (role_id IS NULL OR role_id IN (SELECT id FROM k_staff_roles))),
d_client_accounts AS (SELECT DISTINCT * FROM client_accounts),
k_client_accounts AS (SELECT * FROM d_client_accounts WHERE id NOT IN (SELECT id FROM d_client_accounts GROUP BY id HAVING count(*) > 1)),
d_addresses AS (SELECT DISTINCT * FROM addresses),
k_addresses AS (SELECT * FROM d_addresses WHERE id NOT IN (SELECT id FROM d_addresses GROUP BY id HAVING count(*) > 1)),
d_products AS (SELECT DISTINCT * FROM products),
k_products AS (SELECT * FROM d_products WHERE id NOT IN (SELECT id FROM d_products GROUP BY id HAVING count(*) > 1)),
d_delivery_orders AS (SELECT DISTINCT * FROM delivery_orders),
k_delivery_orders AS (SELECT * FROM d_delivery_orders WHERE id NOT IN (SELECT id FROM d_delivery_orders GROUP BY id HAVING count(*) > 1)
    AND (courier_id IS NULL OR courier_id IN (SELECT id FROM k_staff))
    AND (client_id IS NULL OR client_id IN (SELECT id FROM k_client_accounts))
    AND (delivery_address_id IS NULL OR delivery_address_id IN (SELECT id FROM k_addresses))
    AND (pickup_address_id IS NULL OR pickup_address_id IN (SELECT id FROM k_addresses))
    AND (status_id IS NULL OR status_id IN (SELECT id FROM k_order_statuses))
    AND (payment_method_id IS NULL OR payment_method_id IN (SELECT id FROM k_payment_methods))),
d_order_items AS (SELECT DISTINCT * FROM order_items),
k_order_items AS (SELECT * FROM d_order_items WHERE id NOT IN (SELECT id FROM d_order_items GROUP BY id HAVING count(*) > 1)
    AND (product_id IS NULL OR product_id IN (SELECT id FROM k_products))
    AND (order_id IS NULL OR order_id IN (SELECT id FROM k_delivery_orders))),
d_payments AS (SELECT DISTINCT * FROM payments),
k_payments AS (SELECT * FROM d_payments WHERE id NOT IN (SELECT id FROM d_payments GROUP BY id HAVING count(*) > 1)
    AND order_id NOT IN (SELECT order_id FROM d_payments GROUP BY order_id HAVING count(*) > 1)
    AND (payment_method_id IS NULL OR payment_method_id IN (SELECT id FROM k_payment_methods))
    AND (order_id IS NULL OR order_id IN (SELECT id FROM k_delivery_orders))),
d_reviews AS (SELECT DISTINCT * FROM reviews),
k_reviews AS (SELECT * FROM d_reviews WHERE id NOT IN (SELECT id FROM d_reviews GROUP BY id HAVING count(*) > 1)
    AND order_id NOT IN (SELECT order_id FROM d_reviews GROUP BY order_id HAVING count(*) > 1)
    AND (order_id IS NULL OR order_id IN (SELECT id FROM k_delivery_orders)))
SELECT 'staff_roles' AS table_name, (SELECT count(*) FROM staff_roles) AS rows_read,
  (SELECT count(*) FROM staff_roles) - (SELECT count(*) FROM d_staff_roles) AS duplicates_dropped,
  (SELECT count(*) FROM d_staff_roles) - (SELECT count(*) FROM k_staff_roles) AS rows_quarantined,
  (SELECT count(*) FROM k_staff_roles) AS rows_kept
UNION ALL
SELECT 'order_statuses' AS table_name, (SELECT count(*) FROM order_statuses) AS rows_read,
  (SELECT count(*) FROM order_statuses) - (SELECT count(*) FROM d_order_statuses) AS duplicates_dropped,
  (SELECT count(*) FROM d_order_statuses) - (SELECT count(*) FROM k_order_statuses) AS rows_quarantined,
  (SELECT count(*) FROM k_order_statuses) AS rows_kept
UNION ALL
SELECT 'payment_methods' AS table_name, (SELECT count(*) FROM payment_methods) AS rows_read,
  (SELECT count(*) FROM payment_methods) - (SELECT count(*) FROM d_payment_methods) AS duplicates_dropped,
  (SELECT count(*) FROM d_payment_methods) - (SELECT count(*) FROM k_payment_methods) AS rows_quarantined,
  (SELECT count(*) FROM k_payment_methods) AS rows_kept
UNION ALL
SELECT 'staff' AS table_name, (SELECT count(*) FROM staff) AS rows_read,
  (SELECT count(*) FROM staff) - (SELECT count(*) FROM d_staff) AS duplicates_dropped,
  (SELECT count(*) FROM d_staff) - (SELECT count(*) FROM k_staff) AS rows_quarantined,
  (SELECT count(*) FROM k_staff) AS rows_kept
UNION ALL
SELECT 'client_accounts' AS table_name, (SELECT count(*) FROM client_accounts) AS rows_read,
  (SELECT count(*) FROM client_accounts) - (SELECT count(*) FROM d_client_accounts) AS duplicates_dropped,
  (SELECT count(*) FROM d_client_accounts) - (SELECT count(*) FROM k_client_accounts) AS rows_quarantined,
  (SELECT count(*) FROM k_client_accounts) AS rows_kept
UNION ALL
SELECT 'addresses' AS table_name, (SELECT count(*) FROM addresses) AS rows_read,
  (SELECT count(*) FROM addresses) - (SELECT count(*) FROM d_addresses) AS duplicates_dropped,
  (SELECT count(*) FROM d_addresses) - (SELECT count(*) FROM k_addresses) AS rows_quarantined,
  (SELECT count(*) FROM k_addresses) AS rows_kept
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows_read,
  (SELECT count(*) FROM products) - (SELECT count(*) FROM d_products) AS duplicates_dropped,
  (SELECT count(*) FROM d_products) - (SELECT count(*) FROM k_products) AS rows_quarantined,
  (SELECT count(*) FROM k_products) AS rows_kept
UNION ALL
SELECT 'delivery_orders' AS table_name, (SELECT count(*) FROM delivery_orders) AS rows_read,
  (SELECT count(*) FROM delivery_orders) - (SELECT count(*) FROM d_delivery_orders) AS duplicates_dropped,
  (SELECT count(*) FROM d_delivery_orders) - (SELECT count(*) FROM k_delivery_orders) AS rows_quarantined,
  (SELECT count(*) FROM k_delivery_orders) AS rows_kept
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS rows_read,
  (SELECT count(*) FROM order_items) - (SELECT count(*) FROM d_order_items) AS duplicates_dropped,
  (SELECT count(*) FROM d_order_items) - (SELECT count(*) FROM k_order_items) AS rows_quarantined,
  (SELECT count(*) FROM k_order_items) AS rows_kept
UNION ALL
SELECT 'payments' AS table_name, (SELECT count(*) FROM payments) AS rows_read,
  (SELECT count(*) FROM payments) - (SELECT count(*) FROM d_payments) AS duplicates_dropped,
  (SELECT count(*) FROM d_payments) - (SELECT count(*) FROM k_payments) AS rows_quarantined,
  (SELECT count(*) FROM k_payments) AS rows_kept
UNION ALL
SELECT 'reviews' AS table_name, (SELECT count(*) FROM reviews) AS rows_read,
  (SELECT count(*) FROM reviews) - (SELECT count(*) FROM d_reviews) AS duplicates_dropped,
  (SELECT count(*) FROM d_reviews) - (SELECT count(*) FROM k_reviews) AS rows_quarantined,
  (SELECT count(*) FROM k_reviews) AS rows_kept

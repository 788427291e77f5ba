-- Display labels of the labelled entities.
SELECT 'role' AS entity, id, name AS label FROM staff_roles
UNION ALL SELECT 'address', id, street || ', ' || house_number FROM addresses
UNION ALL SELECT DISTINCT 'order', id, 'Order #' || CAST(id AS VARCHAR) FROM delivery_orders
UNION ALL SELECT 'item', i.id, p.name || ' x ' || CAST(i.quantity AS VARCHAR) FROM order_items i JOIN products p ON i.product_id = p.id
UNION ALL SELECT 'review', id, 'Review for order #' || CAST(order_id AS VARCHAR) FROM reviews
UNION ALL SELECT 'payment', id, 'Payment for order #' || CAST(order_id AS VARCHAR) FROM payments
UNION ALL SELECT 'product', id, name || ' - ' || CAST(price AS VARCHAR) || ' ₽' FROM products

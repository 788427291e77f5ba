-- Each distinct order with its lines sorted by item id.
WITH o AS (SELECT DISTINCT id FROM delivery_orders)
SELECT o.id AS order_id,
       coalesce((SELECT list({'item_id': i.id, 'product_id': i.product_id, 'product_name': p.name,
                              'quantity': i.quantity, 'price_at_order': i.price_at_order} ORDER BY i.id)
                 FROM order_items i LEFT JOIN products p ON i.product_id = p.id
                 WHERE i.order_id = o.id), []) AS items
FROM o

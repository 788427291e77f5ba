-- Lines whose product exists, with the line total at the stored price.
SELECT i.id AS item_id, i.order_id, p.name AS product_name, i.quantity, i.price_at_order,
       CAST(i.price_at_order * i.quantity AS DECIMAL(16,2)) AS total_price
FROM order_items i JOIN products p ON i.product_id = p.id

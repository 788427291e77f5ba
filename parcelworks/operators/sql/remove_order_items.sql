-- Outcome of every order-line delete request.
WITH r AS (SELECT DISTINCT item_id FROM change_feed WHERE topic = 'order_item' AND op = 'delete' AND item_id IS NOT NULL)
SELECT r.item_id, i.id IS NOT NULL AS removed, i.order_id, CAST(i.price_at_order * i.quantity AS DECIMAL(16,2)) AS amount_removed
FROM r LEFT JOIN order_items i ON r.item_id = i.id

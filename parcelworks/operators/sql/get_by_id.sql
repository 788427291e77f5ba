-- Lookup of every order id the change feed mentions.
WITH r AS (SELECT DISTINCT order_id AS id FROM change_feed WHERE order_id IS NOT NULL),
o AS (SELECT DISTINCT id, client_id, status_id, created_at, order_total FROM delivery_orders)
SELECT r.id, o.id IS NOT NULL AS found, o.client_id, o.status_id, o.created_at, o.order_total
FROM r LEFT JOIN o ON r.id = o.id

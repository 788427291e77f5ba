-- Delivered orders created 2026-12-01..2026-12-31 (UTC days) whose client's name or phone contains ' an ' stripped to 'an'.
WITH o AS (SELECT DISTINCT * FROM delivery_orders),
m AS (
  SELECT o.id, o.created_at, o.client_id, s.code AS status_code, o.courier_id
  FROM o JOIN order_statuses s ON o.status_id = s.id
         JOIN client_accounts c ON o.client_id = c.id
  WHERE o.payment_method_id IN (SELECT id FROM payment_methods)
    AND o.delivery_address_id IN (SELECT id FROM addresses)
    AND s.code = 'delivered'
    AND CAST(o.created_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-12-01' AND DATE '2026-12-31'
    AND (contains(upper(c.full_name), 'AN') OR contains(upper(c.phone), 'AN'))
)
SELECT row_number() OVER (ORDER BY created_at DESC, id) AS position, id, created_at, client_id, status_code, courier_id FROM m

-- The ten newest orders with client, address, status and courier.
WITH o AS (SELECT DISTINCT * FROM delivery_orders),
t AS (SELECT * FROM o ORDER BY created_at DESC, id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY t.created_at DESC, t.id) AS INTEGER) AS position, t.id, t.created_at,
       c.full_name AS client_name, a.street, a.house_number, s.name AS status_name, k.full_name AS courier_name
FROM t LEFT JOIN client_accounts c ON t.client_id = c.id
       LEFT JOIN addresses a ON t.delivery_address_id = a.id
       LEFT JOIN order_statuses s ON t.status_id = s.id
       LEFT JOIN staff k ON t.courier_id = k.id

-- Orders whose client, status, method and delivery address exist, with the optional courier.
WITH o AS (SELECT DISTINCT * FROM delivery_orders)
SELECT o.id, o.created_at, o.delivery_cost, o.order_total, c.full_name AS client_name, c.phone AS client_phone,
       s.code AS status_code, s.name AS status_name, m.code AS method_code, a.street, a.house_number,
       k.full_name AS courier_name
FROM o
JOIN client_accounts c ON o.client_id = c.id
JOIN order_statuses s ON o.status_id = s.id
JOIN payment_methods m ON o.payment_method_id = m.id
JOIN addresses a ON o.delivery_address_id = a.id
LEFT JOIN staff k ON o.courier_id = k.id

-- Full order records.
WITH o AS (SELECT DISTINCT * FROM delivery_orders),
al AS (
  SELECT id, concat_ws(', ', street || ', ' || house_number,
         CASE WHEN apartment_number <> '' THEN 'apt. ' || apartment_number END,
         CASE WHEN entrance <> '' THEN 'entrance ' || entrance END,
         CASE WHEN floor <> 0 THEN 'floor ' || CAST(floor AS VARCHAR) END,
         CASE WHEN door_code <> '' THEN 'code ' || door_code END) AS line
  FROM addresses
),
pay AS (SELECT p.order_id, p.amount, p.status, m.code FROM payments p LEFT JOIN payment_methods m ON p.payment_method_id = m.id
        QUALIFY row_number() OVER (PARTITION BY p.order_id ORDER BY p.id) = 1),
rev AS (SELECT order_id, rating, text FROM reviews QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY id) = 1)
SELECT o.id, o.created_at, o.delivery_cost, o.order_total, c.full_name AS client_name, c.phone AS client_phone,
       s.code AS status_code, s.name AS status_name, m.code AS method_code, a.street, a.house_number,
       k.full_name AS courier_name, dl.line AS delivery_line, pl.line AS pickup_line,
       coalesce((SELECT list({'product_name': p.name, 'quantity': i.quantity, 'price_at_order': i.price_at_order,
                              'total_price': CAST(i.price_at_order * i.quantity AS DECIMAL(16,2))} ORDER BY i.id)
                 FROM order_items i JOIN products p ON i.product_id = p.id WHERE i.order_id = o.id), []) AS lines,
       pay.amount AS payment_amount, pay.status AS payment_status, pay.code AS payment_method_code,
       rev.rating AS review_rating, rev.text AS review_text
FROM o
JOIN client_accounts c ON o.client_id = c.id
JOIN order_statuses s ON o.status_id = s.id
JOIN payment_methods m ON o.payment_method_id = m.id
JOIN addresses a ON o.delivery_address_id = a.id
LEFT JOIN staff k ON o.courier_id = k.id
LEFT JOIN al dl ON o.delivery_address_id = dl.id
LEFT JOIN al pl ON o.pickup_address_id = pl.id
LEFT JOIN pay ON pay.order_id = o.id
LEFT JOIN rev ON rev.order_id = o.id

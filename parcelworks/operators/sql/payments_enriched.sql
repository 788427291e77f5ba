-- Payments whose order and own method exist.
WITH o AS (SELECT DISTINCT id, created_at, client_id FROM delivery_orders)
SELECT p.id AS payment_id, p.order_id, o.created_at AS order_created_at, o.client_id, p.amount, p.status,
       p.transaction_number, p.paid_at, m.code AS method_code
FROM payments p JOIN o ON p.order_id = o.id JOIN payment_methods m ON p.payment_method_id = m.id

-- Payments per method, unused methods included.
SELECT m.id AS method_id, m.code, m.name,
       (SELECT count(*) FROM payments p WHERE p.payment_method_id = m.id) AS payment_count,
       CAST(coalesce((SELECT sum(amount) FROM payments p WHERE p.payment_method_id = m.id), 0) AS DECIMAL(20,2)) AS total_amount
FROM payment_methods m

-- Payments that disagree with their order or are recorded inconsistently.
WITH o AS (SELECT DISTINCT id, order_total, delivery_cost, payment_method_id FROM delivery_orders),
j AS (
  SELECT p.id AS payment_id, p.order_id, p.amount,
         CAST(o.order_total + o.delivery_cost AS DECIMAL(11,2)) AS expected_amount,
         o.id IS NOT NULL AS found, p.payment_method_id <> o.payment_method_id AS method_diff,
         m.id IS NULL AS no_method, p.status <> lower(trim(p.status)) AS odd_status
  FROM payments p LEFT JOIN o ON p.order_id = o.id LEFT JOIN payment_methods m ON p.payment_method_id = m.id
),
k AS (
  SELECT payment_id, order_id, amount, expected_amount, CAST(amount - expected_amount AS DECIMAL(12,2)) AS difference,
    list_filter([CASE WHEN NOT found THEN 'unknown_order' END,
                 CASE WHEN found AND amount <> expected_amount THEN 'amount_mismatch' END,
                 CASE WHEN found AND method_diff THEN 'method_mismatch' END,
                 CASE WHEN no_method THEN 'unknown_method' END,
                 CASE WHEN odd_status THEN 'status_not_normalized' END], lambda x: x IS NOT NULL) AS issues
  FROM j
)
SELECT * FROM k WHERE len(issues) > 0

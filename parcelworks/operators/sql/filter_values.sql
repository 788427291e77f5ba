-- Cancelled cash orders without a courier.
SELECT DISTINCT id, status_id, payment_method_id, courier_id FROM delivery_orders
WHERE status_id IN (SELECT id FROM order_statuses WHERE code = 'cancelled')
  AND payment_method_id IN (SELECT id FROM payment_methods WHERE code = 'cash')
  AND courier_id IS NULL

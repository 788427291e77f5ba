-- Every stored order row, five columns.
SELECT id, created_at, status_id, courier_id, order_total FROM delivery_orders

-- Routing of every distinct change-feed event: valid, or the first reason it is malformed.
WITH e AS (SELECT DISTINCT * FROM change_feed)
SELECT event_id, topic,
  reason IS NULL AS valid, reason
FROM (
  SELECT event_id, topic,
    CASE
      WHEN topic NOT IN ('order_status', 'order_item', 'client', 'delivery_quote') THEN 'unknown_topic'
      WHEN NOT ((topic = 'order_status' AND op = 'update') OR (topic = 'order_item' AND op IN ('insert', 'update', 'delete'))
                OR (topic = 'client' AND op = 'update') OR (topic = 'delivery_quote' AND op = 'request')) THEN 'bad_op'
      WHEN (topic = 'order_status' AND (order_id IS NULL OR new_status IS NULL))
        OR (topic = 'order_item' AND (item_id IS NULL OR (op = 'insert' AND (order_id IS NULL OR product_id IS NULL))))
        OR (topic = 'client' AND (client_id IS NULL OR new_status IS NULL))
        OR (topic = 'delivery_quote' AND order_id IS NULL) THEN 'missing_field'
    END AS reason
  FROM e
)

-- Status requests applied one at a time per order in (event_ts, event_id) order.
WITH RECURSIVE
r AS (SELECT DISTINCT event_id, event_ts, order_id, new_status FROM change_feed WHERE topic = 'order_status' AND op = 'update'),
o AS (SELECT DISTINCT d.id, s.code AS s0 FROM delivery_orders d LEFT JOIN order_statuses s ON d.status_id = s.id),
k AS (SELECT r.*, row_number() OVER (PARTITION BY r.order_id ORDER BY r.event_ts, r.event_id) AS rn FROM r WHERE r.order_id IN (SELECT id FROM o)),
walk AS (
  SELECT k.order_id, k.rn, k.event_id, k.new_status, o.s0 AS status_before,
         coalesce(k.new_status = 'cancelled' OR (o.s0, k.new_status) IN (('created', 'confirmed'), ('confirmed', 'assigned'), ('assigned', 'dispatched'), ('dispatched', 'delivered')), false) AS ok
  FROM k JOIN o ON k.order_id = o.id WHERE k.rn = 1
  UNION ALL
  SELECT k.order_id, k.rn, k.event_id, k.new_status, w.status_after,
         coalesce(k.new_status = 'cancelled' OR (w.status_after, k.new_status) IN (('created', 'confirmed'), ('confirmed', 'assigned'), ('assigned', 'dispatched'), ('dispatched', 'delivered')), false)
  FROM (SELECT *, CASE WHEN ok THEN new_status ELSE status_before END AS status_after FROM walk) w
  JOIN k ON k.order_id = w.order_id AND k.rn = w.rn + 1
)
SELECT event_id, order_id, new_status, status_before,
       CASE WHEN ok THEN new_status ELSE status_before END AS status_after,
       CASE WHEN ok THEN 'accepted' ELSE 'rejected' END AS outcome
FROM walk
UNION ALL
SELECT event_id, order_id, new_status, NULL, NULL, CASE WHEN new_status = 'cancelled' THEN 'noop' ELSE 'rejected' END
FROM r WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM o)

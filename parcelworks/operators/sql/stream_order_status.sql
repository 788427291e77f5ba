-- End state per order after its status requests, applied one at a time in (event_ts, event_id) order.
WITH RECURSIVE
r AS (SELECT DISTINCT event_id, event_ts, order_id, new_status FROM change_feed WHERE topic = 'order_status' AND op = 'update'),
o AS (SELECT DISTINCT d.id, s.code AS s0, d.confirmed_at, d.courier_assigned_at, d.dispatched_at, d.delivered_at
      FROM delivery_orders d LEFT JOIN order_statuses s ON d.status_id = s.id),
k AS (SELECT r.*, row_number() OVER (PARTITION BY r.order_id ORDER BY r.event_ts, r.event_id) AS rn FROM r WHERE r.order_id IN (SELECT id FROM o)),
step AS (
  SELECT o.id AS order_id, 0 AS rn, o.s0 AS state, o.confirmed_at, o.courier_assigned_at, o.dispatched_at, o.delivered_at FROM o
  WHERE o.id IN (SELECT order_id FROM k)
  UNION ALL
  SELECT s.order_id, k.rn,
    CASE WHEN a.ok THEN k.new_status ELSE s.state END,
    CASE WHEN a.ok AND k.new_status = 'confirmed' THEN coalesce(s.confirmed_at, k.event_ts) ELSE s.confirmed_at END,
    CASE WHEN a.ok AND k.new_status = 'assigned' THEN coalesce(s.courier_assigned_at, k.event_ts) ELSE s.courier_assigned_at END,
    CASE WHEN a.ok AND k.new_status = 'dispatched' THEN coalesce(s.dispatched_at, k.event_ts) ELSE s.dispatched_at END,
    CASE WHEN a.ok AND k.new_status = 'delivered' THEN coalesce(s.delivered_at, k.event_ts) ELSE s.delivered_at END
  FROM step s JOIN k ON k.order_id = s.order_id AND k.rn = s.rn + 1,
  LATERAL (SELECT coalesce(k.new_status = 'cancelled' OR (s.state, k.new_status) IN (('created', 'confirmed'), ('confirmed', 'assigned'), ('assigned', 'dispatched'), ('dispatched', 'delivered')), false) AS ok) a
)
SELECT order_id, state AS status_code, confirmed_at, courier_assigned_at, dispatched_at, delivered_at
FROM step QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY rn DESC) = 1

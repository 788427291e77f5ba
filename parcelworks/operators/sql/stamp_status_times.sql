-- Free status edits from the last known requested code per order, stamped at 2026-12-31 23:59:59 UTC.
WITH e AS (SELECT DISTINCT event_id, event_ts, order_id, new_status FROM change_feed
           WHERE topic = 'order_status' AND op = 'update' AND new_status IN (SELECT code FROM order_statuses)),
l AS (SELECT order_id, new_status FROM e QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC, event_id DESC) = 1),
o AS (SELECT DISTINCT id, confirmed_at, courier_assigned_at, dispatched_at, delivered_at FROM delivery_orders)
SELECT o.id, l.new_status AS status_code,
  CASE WHEN l.new_status = 'confirmed' AND o.confirmed_at IS NULL THEN TIMESTAMPTZ '2026-12-31 23:59:59+00' ELSE o.confirmed_at END AS confirmed_at,
  CASE WHEN l.new_status = 'assigned' AND o.courier_assigned_at IS NULL THEN TIMESTAMPTZ '2026-12-31 23:59:59+00' ELSE o.courier_assigned_at END AS courier_assigned_at,
  CASE WHEN l.new_status = 'dispatched' AND o.dispatched_at IS NULL THEN TIMESTAMPTZ '2026-12-31 23:59:59+00' ELSE o.dispatched_at END AS dispatched_at,
  CASE WHEN l.new_status = 'delivered' AND o.delivered_at IS NULL THEN TIMESTAMPTZ '2026-12-31 23:59:59+00' ELSE o.delivered_at END AS delivered_at
FROM o JOIN l ON o.id = l.order_id

-- Orders whose stage times or courier do not fit their status.
WITH o AS (SELECT DISTINCT id, created_at, status_id, courier_id, confirmed_at, courier_assigned_at, dispatched_at, delivered_at FROM delivery_orders),
j AS (
  SELECT o.*, s.id AS sid, s.code,
         CASE s.code WHEN 'created' THEN 1 WHEN 'confirmed' THEN 2 WHEN 'assigned' THEN 3 WHEN 'dispatched' THEN 4 WHEN 'delivered' THEN 5 ELSE 0 END AS pos
  FROM o LEFT JOIN order_statuses s ON o.status_id = s.id
),
k AS (
  SELECT id, code AS status_code,
    list_filter([
      CASE WHEN sid IS NULL THEN 'unknown_status' END,
      CASE WHEN pos >= 2 AND confirmed_at IS NULL THEN 'missing_confirmed_at' END,
      CASE WHEN pos >= 3 AND courier_assigned_at IS NULL THEN 'missing_courier_assigned_at' END,
      CASE WHEN pos >= 4 AND dispatched_at IS NULL THEN 'missing_dispatched_at' END,
      CASE WHEN pos >= 5 AND delivered_at IS NULL THEN 'missing_delivered_at' END,
      CASE WHEN pos BETWEEN 1 AND 1 AND confirmed_at IS NOT NULL THEN 'early_confirmed_at' END,
      CASE WHEN pos BETWEEN 1 AND 2 AND courier_assigned_at IS NOT NULL THEN 'early_courier_assigned_at' END,
      CASE WHEN pos BETWEEN 1 AND 3 AND dispatched_at IS NOT NULL THEN 'early_dispatched_at' END,
      CASE WHEN pos BETWEEN 1 AND 4 AND delivered_at IS NOT NULL THEN 'early_delivered_at' END,
      CASE WHEN pos >= 3 AND courier_id IS NULL THEN 'missing_courier' END,
      CASE WHEN coalesce(confirmed_at < created_at, false) OR coalesce(courier_assigned_at < confirmed_at, false)
             OR coalesce(dispatched_at < courier_assigned_at, false) OR coalesce(delivered_at < dispatched_at, false)
           THEN 'time_order' END], lambda x: x IS NOT NULL) AS issues
  FROM j
)
SELECT * FROM k WHERE len(issues) > 0

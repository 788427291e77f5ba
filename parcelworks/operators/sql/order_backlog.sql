-- Orders waiting in each stage at the end of every day.
WITH o AS (
  SELECT DISTINCT d.id, d.created_at, d.confirmed_at, d.courier_assigned_at, d.dispatched_at, d.delivered_at
  FROM delivery_orders d LEFT JOIN order_statuses s ON d.status_id = s.id
  WHERE coalesce(s.code, '') NOT IN ('cancelled', 'returned') AND NOT (coalesce(s.code, '') = 'delivered' AND d.delivered_at IS NULL)
), days AS (
  SELECT CAST(unnest(generate_series(date_trunc('day', min(created_at)), date_trunc('day', max(created_at)), INTERVAL 1 DAY)) AS DATE) AS day FROM o
), waiting AS (
  SELECT day, CASE WHEN dispatched_at < day + 1 THEN 'dispatched' WHEN courier_assigned_at < day + 1 THEN 'assigned'
                   WHEN confirmed_at < day + 1 THEN 'confirmed' ELSE 'created' END AS stage
  FROM days JOIN o ON created_at < day + 1 AND (delivered_at IS NULL OR delivered_at >= day + 1)
)
SELECT days.day, s.stage, count(w.day) AS orders
FROM days CROSS JOIN (VALUES ('created'), ('confirmed'), ('assigned'), ('dispatched')) s(stage)
LEFT JOIN waiting w ON w.day = days.day AND w.stage = s.stage
GROUP BY ALL

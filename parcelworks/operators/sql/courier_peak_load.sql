-- The most orders each courier carried at once, counted anew at every assignment.
WITH carried AS (
  SELECT DISTINCT o.id, o.courier_id AS c, o.courier_assigned_at AS a, o.delivered_at AS d
  FROM delivery_orders o LEFT JOIN order_statuses s ON s.id = o.status_id
  WHERE o.courier_assigned_at IS NOT NULL
    AND (o.delivered_at > o.courier_assigned_at OR (o.delivered_at IS NULL AND s.code IN ('assigned', 'dispatched')))),
loads AS (
  SELECT x.c, x.a AS moment, count(DISTINCT y.id) AS load
  FROM carried x JOIN carried y ON y.c = x.c AND y.a <= x.a AND (y.d IS NULL OR y.d > x.a)
  GROUP BY x.c, x.a),
peaks AS (SELECT c, max(load) AS peak FROM loads GROUP BY c)
SELECT st.id AS courier_id, (SELECT count(*) FROM carried WHERE c = st.id) AS orders_carried,
  coalesce(p.peak, 0) AS peak_load, (SELECT min(moment) FROM loads l WHERE l.c = st.id AND l.load = p.peak) AS peak_at
FROM staff st JOIN staff_roles r ON r.id = st.role_id AND r.name = 'courier' LEFT JOIN peaks p ON p.c = st.id

-- Confirmed orders dispatched one at a time to the working courier with the smallest (load, hire date, id).
WITH RECURSIVE
o AS (SELECT DISTINCT id, created_at, status_id, courier_id FROM delivery_orders),
req AS (SELECT id AS order_id, row_number() OVER (ORDER BY created_at, id) AS seq FROM o
        WHERE status_id IN (SELECT id FROM order_statuses WHERE code = 'confirmed')),
c AS (
  SELECT s.id, s.hire_date,
         (SELECT count(*) FROM o WHERE o.courier_id = s.id
            AND o.status_id IN (SELECT id FROM order_statuses WHERE code IN ('assigned', 'dispatched'))) AS load
  FROM staff s WHERE s.status = 'works' AND s.role_id IN (SELECT id FROM staff_roles WHERE name = 'courier')
),
walk AS (
  SELECT 0 AS seq, (SELECT list({'load': load, 'hire': hire_date, 'id': id}) FROM c) AS loads,
         CAST(NULL AS BIGINT) AS courier_id, CAST(NULL AS BIGINT) AS load_before
  UNION ALL
  SELECT w.seq + 1,
         list_transform(w.loads, lambda x: CASE WHEN x.id = p.pick.id THEN {'load': x.load + 1, 'hire': x.hire, 'id': x.id} ELSE x END),
         p.pick.id, p.pick.load
  FROM walk w, LATERAL (SELECT list_sort(w.loads)[1] AS pick) p
  WHERE w.seq < (SELECT count(*) FROM req)
)
SELECT req.order_id, req.seq, w.courier_id, w.load_before
FROM req LEFT JOIN walk w ON w.seq = req.seq

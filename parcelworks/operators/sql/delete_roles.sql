-- Per role, staff and open orders; a role with open orders of its couriers is blocked.
WITH o AS (
  SELECT DISTINCT o.id, o.courier_id, coalesce(s.code NOT IN ('delivered', 'cancelled'), true) AS open
  FROM delivery_orders o LEFT JOIN order_statuses s ON s.id = o.status_id),
st AS (
  SELECT t.id, t.role_id, count(o.id) AS held,
    CASE WHEN r.name = 'courier' OR NOT EXISTS (SELECT 1 FROM staff_roles WHERE name = 'courier')
      THEN count(o.id) FILTER (o.open) ELSE 0 END AS open_orders
  FROM staff t LEFT JOIN staff_roles r ON r.id = t.role_id LEFT JOIN o ON o.courier_id = t.id GROUP BY t.id, t.role_id, r.name)
SELECT r.id AS role_id, r.name AS role_name, count(st.id) AS staff_count, count(st.id) FILTER (st.open_orders > 0) AS blocking_staff,
  coalesce(sum(st.open_orders), 0)::BIGINT AS open_orders, coalesce(sum(st.open_orders), 0) > 0 AS blocked,
  (CASE WHEN coalesce(sum(st.open_orders), 0) > 0 THEN 0 ELSE coalesce(sum(st.held), 0) END)::BIGINT AS orders_released
FROM staff_roles r LEFT JOIN st ON st.role_id = r.id GROUP BY r.id, r.name

-- Archive rows of the client updates that move an account to exactly 'inactive'.
WITH e AS (SELECT DISTINCT event_id, event_ts, client_id, new_status, full_name, email, phone FROM change_feed
           WHERE topic = 'client' AND op = 'update' AND client_id IN (SELECT id FROM client_accounts)),
s AS (
  SELECT e.*,
    lag(new_status) OVER w AS p_status, lag(full_name) OVER w AS p_full_name, lag(email) OVER w AS p_email,
    lag(phone) OVER w AS p_phone, row_number() OVER w AS rn
  FROM e WINDOW w AS (PARTITION BY client_id ORDER BY event_ts, event_id)
),
o AS (SELECT DISTINCT id, client_id, order_total, delivery_cost FROM delivery_orders),
t AS (SELECT client_id, count(*) AS n, sum(order_total + delivery_cost) AS spent FROM o GROUP BY client_id)
SELECT s.event_id, s.client_id,
  CASE WHEN s.rn = 1 THEN c.full_name ELSE s.p_full_name END AS full_name,
  CASE WHEN s.rn = 1 THEN c.email ELSE s.p_email END AS email,
  CASE WHEN s.rn = 1 THEN c.phone ELSE s.p_phone END AS phone,
  c.registration_date, s.event_ts AS deactivation_date, 'Деактивация через систему управления' AS deactivation_reason,
  coalesce(t.n, 0) AS total_orders, CAST(coalesce(t.spent, 0) AS DECIMAL(20,2)) AS total_spent
FROM s JOIN client_accounts c ON s.client_id = c.id LEFT JOIN t ON t.client_id = s.client_id
WHERE s.new_status = 'inactive'
  AND coalesce((CASE WHEN s.rn = 1 THEN c.status ELSE s.p_status END) <> 'inactive', true)

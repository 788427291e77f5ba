-- Client rating as at 2026-12-31 23:59:59 UTC.
WITH o AS (SELECT DISTINCT id, client_id, created_at AT TIME ZONE 'UTC' AS created FROM delivery_orders),
c AS (
  SELECT cl.id AS client_id,
    (SELECT count(*) FROM o WHERE o.client_id = cl.id AND o.created >= TIMESTAMP '2026-12-31 23:59:59' - INTERVAL 1 YEAR) AS y,
    (SELECT count(*) FROM o WHERE o.client_id = cl.id AND o.created >= TIMESTAMP '2026-12-31 23:59:59' - INTERVAL 1 MONTH) AS m,
    (SELECT sum(r.rating) FROM reviews r JOIN o ON r.order_id = o.id WHERE o.client_id = cl.id) AS rs,
    (SELECT count(*) FROM reviews r JOIN o ON r.order_id = o.id WHERE o.client_id = cl.id) AS rn
  FROM client_accounts cl
),
r AS (
  SELECT client_id, y, m,
    CASE WHEN rn = 0 THEN CAST(5 AS DECIMAL(4,2))
         ELSE CAST(((200 * rs + rn) // (2 * rn)) / 100 AS DECIMAL(4,2)) END AS avg_review
  FROM c
)
SELECT client_id, y AS orders_last_year, m AS orders_last_month, avg_review,
       CAST(round(least(CAST(0.3 AS DECIMAL(5,1)) * y + CAST(1.2 AS DECIMAL(5,1)) * avg_review + CAST(0.5 AS DECIMAL(5,1)) * m, 10.00), 2) AS DECIMAL(4,2)) AS rating
FROM r

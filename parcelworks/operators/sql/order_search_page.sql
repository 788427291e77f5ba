-- Page 2 (20 rows a page) of the order search of search_orders.
WITH o AS (SELECT DISTINCT * FROM delivery_orders),
m AS (
  SELECT o.id, o.created_at, o.client_id, s.code AS status_code, o.courier_id
  FROM o JOIN order_statuses s ON o.status_id = s.id
         JOIN client_accounts c ON o.client_id = c.id
  WHERE o.payment_method_id IN (SELECT id FROM payment_methods)
    AND o.delivery_address_id IN (SELECT id FROM addresses)
    AND s.code = 'delivered'
    AND CAST(o.created_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-12-01' AND DATE '2026-12-31'
    AND (contains(upper(c.full_name), 'AN') OR contains(upper(c.phone), 'AN'))
),
n AS (SELECT count(*) AS total, greatest(1, CAST(ceil(count(*) / 20.0) AS INTEGER)) AS pages FROM m),
p AS (SELECT CASE WHEN 2 < 1 OR 2 > pages THEN pages ELSE 2 END AS page, pages, total FROM n),
r AS (SELECT row_number() OVER (ORDER BY created_at DESC, id) AS position, * FROM m)
SELECT r.position, r.id, r.created_at, r.client_id, r.status_code, r.courier_id,
       p.page AS page_number, p.pages AS num_pages, p.total AS total_count, p.page > 1 AS has_previous, p.page < p.pages AS has_next
FROM r, p
WHERE r.position > (p.page - 1) * 20 AND r.position <= p.page * 20

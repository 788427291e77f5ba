-- Accounts that share a valid e-mail with one registered earlier.
WITH a AS (
  SELECT id, registration_date, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e FROM client_accounts),
v AS (SELECT * FROM a WHERE length(e) <= 254 AND regexp_full_match(e, '[^@\s]+@[^@\s]+\.[^@\s]+')),
k AS (SELECT id, first_value(id) OVER (PARTITION BY e ORDER BY registration_date, id) AS kept_id FROM v)
SELECT id AS merged_id, kept_id, (SELECT count(DISTINCT o.id) FROM delivery_orders o WHERE o.client_id = k.id) AS orders_moved
FROM k WHERE id <> kept_id

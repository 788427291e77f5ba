-- Admin date presets as at 2026-12-31 23:59:59 UTC.
WITH o AS (SELECT DISTINCT id, created_at, created_at AT TIME ZONE 'UTC' AS t FROM delivery_orders)
SELECT 'today' AS preset, id, created_at FROM o WHERE t >= TIMESTAMP '2026-12-31' AND t < TIMESTAMP '2027-01-01'
UNION ALL SELECT 'past_7_days', id, created_at FROM o WHERE t >= TIMESTAMP '2026-12-24' AND t < TIMESTAMP '2027-01-01'
UNION ALL SELECT 'this_month', id, created_at FROM o WHERE t >= TIMESTAMP '2026-12-01' AND t < TIMESTAMP '2027-01-01'
UNION ALL SELECT 'this_year', id, created_at FROM o WHERE t >= TIMESTAMP '2026-01-01' AND t < TIMESTAMP '2027-01-01'

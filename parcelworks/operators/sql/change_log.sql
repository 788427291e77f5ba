-- Client accounts whose last client update differs from the stored row.
WITH e AS (SELECT DISTINCT event_id, event_ts, client_id, new_status, full_name, email, phone
           FROM change_feed WHERE topic = 'client' AND op = 'update' AND client_id IS NOT NULL),
l AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY event_ts DESC, event_id DESC) = 1),
d AS (
  SELECT c.id,
    list_filter([CASE WHEN c.full_name IS DISTINCT FROM l.full_name THEN 'full_name' END,
                 CASE WHEN c.email IS DISTINCT FROM l.email THEN 'email' END,
                 CASE WHEN c.phone IS DISTINCT FROM l.phone THEN 'phone' END,
                 CASE WHEN c.status IS DISTINCT FROM l.new_status THEN 'status' END], lambda x: x IS NOT NULL) AS changed_fields
  FROM client_accounts c JOIN l ON c.id = l.client_id
)
SELECT id, 'changed' AS action, changed_fields FROM d WHERE len(changed_fields) > 0

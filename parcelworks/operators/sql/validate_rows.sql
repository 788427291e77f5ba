-- Form validation of client accounts: required, length, e-mail shape.
WITH v AS (
  SELECT id,
    regexp_replace(full_name, '^\s+|\s+$', '', 'g') AS full_name,
    regexp_replace(email, '^\s+|\s+$', '', 'g') AS email,
    regexp_replace(phone, '^\s+|\s+$', '', 'g') AS phone,
    regexp_replace(status, '^\s+|\s+$', '', 'g') AS status
  FROM client_accounts
)
SELECT id, 'full_name' AS field, 'required' AS error FROM v WHERE coalesce(full_name, '') = ''
UNION ALL SELECT id, 'full_name', 'too_long' FROM v WHERE full_name <> '' AND length(full_name) > 255
UNION ALL SELECT id, 'email', 'required' FROM v WHERE coalesce(email, '') = ''
UNION ALL SELECT id, 'email', 'too_long' FROM v WHERE email <> '' AND length(email) > 254
UNION ALL SELECT id, 'email', 'bad_email' FROM v WHERE email <> '' AND NOT regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+')
UNION ALL SELECT id, 'phone', 'required' FROM v WHERE coalesce(phone, '') = ''
UNION ALL SELECT id, 'phone', 'too_long' FROM v WHERE phone <> '' AND length(phone) > 20
UNION ALL SELECT id, 'status', 'too_long' FROM v WHERE status <> '' AND length(status) > 20

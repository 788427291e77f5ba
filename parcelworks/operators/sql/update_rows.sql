-- Client accounts after each known client's last update image, with whether the update archived the account.
WITH e AS (SELECT DISTINCT event_id, event_ts, client_id, new_status, full_name, email, phone FROM change_feed
           WHERE topic = 'client' AND op = 'update' AND client_id IN (SELECT id FROM client_accounts)),
l AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY event_ts DESC, event_id DESC) = 1)
SELECT c.id, l.email, l.phone, l.full_name, c.registration_date, l.new_status AS status,
       coalesce(l.new_status = 'inactive' AND NOT coalesce(c.status = 'inactive', false), false) AS archived
FROM client_accounts c JOIN l ON c.id = l.client_id

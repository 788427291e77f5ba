-- Stored accounts and their updates in order; a version starts where a detail changes.
WITH states AS (
  SELECT id AS client_id, full_name, email, phone, status, NULL::TIMESTAMPTZ AS ts, -1 AS event_id FROM client_accounts
  UNION ALL
  SELECT DISTINCT client_id, full_name, email, phone, new_status, event_ts, event_id FROM change_feed
  WHERE topic = 'client' AND client_id IN (SELECT id FROM client_accounts)),
marked AS (
  SELECT *, event_id = -1 OR lag({'a': full_name, 'b': email, 'c': phone, 'd': status}) OVER w
    IS DISTINCT FROM {'a': full_name, 'b': email, 'c': phone, 'd': status} AS starts
  FROM states WINDOW w AS (PARTITION BY client_id ORDER BY ts NULLS FIRST, event_id))
SELECT client_id, row_number() OVER w AS version, full_name, email, phone, status, ts AS valid_from, lead(ts) OVER w AS valid_to
FROM marked WHERE starts WINDOW w AS (PARTITION BY client_id ORDER BY ts NULLS FIRST, event_id)

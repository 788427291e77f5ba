-- Orders whose client's name or phone contains both 'catering ltd' and 'north'.
WITH o AS (SELECT DISTINCT id, client_id FROM delivery_orders)
SELECT o.id, o.client_id FROM o JOIN client_accounts c ON o.client_id = c.id
WHERE (contains(upper(c.full_name), 'CATERING LTD') OR contains(upper(c.phone), 'CATERING LTD'))
  AND (contains(upper(c.full_name), 'NORTH') OR contains(upper(c.phone), 'NORTH'))

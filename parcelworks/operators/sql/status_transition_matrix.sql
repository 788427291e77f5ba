-- Every ordered pair of status codes and whether the status rule allows it.
SELECT a.code AS from_code, b.code AS to_code,
       coalesce(b.code = 'cancelled'
         OR (a.code = 'created' AND b.code = 'confirmed')
         OR (a.code = 'confirmed' AND b.code = 'assigned')
         OR (a.code = 'assigned' AND b.code = 'dispatched')
         OR (a.code = 'dispatched' AND b.code = 'delivered'), false) AS allowed
FROM order_statuses a, order_statuses b

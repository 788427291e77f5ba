-- Expected and charged price of deliveries between located addresses.
WITH o AS (SELECT DISTINCT id, pickup_address_id, delivery_address_id, delivery_cost FROM delivery_orders),
a AS (SELECT id, radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lon FROM addresses WHERE latitude <> 0 AND longitude <> 0),
w AS (SELECT i.order_id, sum(i.quantity * p.weight_kg) AS kg FROM order_items i JOIN products p ON i.product_id = p.id GROUP BY 1),
x AS (
  SELECT o.id AS order_id,
         2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS distance_km,
         CAST(coalesce(w.kg, 0) AS DECIMAL(20,2)) AS weight_kg, o.delivery_cost AS charged_cost
  FROM o JOIN a ON o.pickup_address_id = a.id JOIN a b ON o.delivery_address_id = b.id LEFT JOIN w ON w.order_id = o.id
), y AS (SELECT *, 150 + 10 * distance_km + 5 * greatest(weight_kg::DOUBLE - 5, 0) AS expected_cost FROM x)
SELECT order_id, distance_km, weight_kg, expected_cost, charged_cost, charged_cost::DOUBLE - expected_cost AS difference FROM y

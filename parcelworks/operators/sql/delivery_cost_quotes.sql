-- Price of every delivery quote request.
WITH q AS (SELECT DISTINCT event_id, order_id, distance_km, weight_kg FROM change_feed WHERE topic = 'delivery_quote')
SELECT event_id, order_id, distance_km, weight_kg,
       CAST(round(150.00 + 10 * distance_km + 5 * greatest(coalesce(weight_kg - 5, 0), 0), 2) AS DECIMAL(12,2)) AS cost
FROM q

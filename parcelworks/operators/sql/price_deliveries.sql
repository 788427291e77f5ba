-- Outcome of every delivery quote request.
WITH q AS (SELECT DISTINCT event_id, order_id, distance_km, weight_kg FROM change_feed WHERE topic = 'delivery_quote' AND op = 'request')
SELECT q.event_id, q.order_id,
       CAST(round(150.00 + 10 * q.distance_km + 5 * greatest(coalesce(q.weight_kg - 5, 0), 0), 2) AS DECIMAL(12,2)) AS cost,
       CASE WHEN q.order_id NOT IN (SELECT id FROM delivery_orders) OR q.order_id IS NULL THEN 'unknown_order'
            WHEN q.distance_km IS NULL THEN 'rejected' ELSE 'applied' END AS outcome
FROM q

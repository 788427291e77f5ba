-- Review texts cut to 50 characters plus an ellipsis.
SELECT id, order_id, rating,
       CASE WHEN length(text) > 50 THEN substring(text, 1, 50) || '...' ELSE text END AS short_text
FROM reviews

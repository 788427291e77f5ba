-- Products whose name or description contains 'pack', by name then id.
SELECT row_number() OVER (ORDER BY name, id) AS position, id, name, price
FROM products
WHERE contains(upper(name), 'PACK') OR coalesce(contains(upper(description), 'PACK'), false)

-- Printable address lines.
SELECT id, concat_ws(', ', street || ', ' || house_number,
       CASE WHEN apartment_number <> '' THEN 'apt. ' || apartment_number END,
       CASE WHEN entrance <> '' THEN 'entrance ' || entrance END,
       CASE WHEN floor <> 0 THEN 'floor ' || CAST(floor AS VARCHAR) END,
       CASE WHEN door_code <> '' THEN 'code ' || door_code END) AS line
FROM addresses

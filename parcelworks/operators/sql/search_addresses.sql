-- Addresses whose street or house number contains 'lane', by street, house number, id.
SELECT row_number() OVER (ORDER BY street, house_number, id) AS position, id, street, house_number
FROM addresses
WHERE contains(upper(street), 'LANE') OR contains(upper(house_number), 'LANE')

-- Products by price descending, then name, then id.
SELECT row_number() OVER (ORDER BY price DESC NULLS FIRST, name ASC NULLS LAST, id) AS position, id, name, price FROM products

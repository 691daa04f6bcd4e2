-- Order-line keys held by more than one row.
SELECT order_id, product_id, count(*) AS row_count
FROM order_lines
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY order_id, product_id
HAVING count(*) > 1

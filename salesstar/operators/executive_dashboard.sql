-- Net sales by product category and repaired customer region.
WITH cm AS (SELECT customer_id, array_to_string(list_transform(regexp_extract_all(region, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS region FROM customer_master)
SELECT p.category, c.region, CAST(sum(s.sales) AS DECIMAL(38,2)) AS total_sales
FROM order_lines s
JOIN product_catalog p ON s.product_id = p.product_id
JOIN cm c ON s.customer_id = c.customer_id
GROUP BY p.category, c.region

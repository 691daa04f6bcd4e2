-- The executive dashboard over the latest version of each (order, product).
WITH lines AS (
SELECT order_id, order_date, customer_id, product_id, sales, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id
    ORDER BY loaded_at DESC NULLS LAST, sales DESC NULLS LAST, order_date DESC NULLS LAST,
             customer_id DESC NULLS LAST) AS rn
  FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
WHERE rn = 1),
cm AS (SELECT customer_id, array_to_string(list_transform(regexp_extract_all(region, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS region FROM customer_master)
SELECT p.category, c.region, CAST(sum(s.sales) AS DECIMAL(38,2)) AS total_sales, count(*) AS line_count
FROM lines s
JOIN product_catalog p ON s.product_id = p.product_id
JOIN cm c ON s.customer_id = c.customer_id
GROUP BY p.category, c.region

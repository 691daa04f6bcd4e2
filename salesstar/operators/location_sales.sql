-- Net sales and buying customers by region, state and city, with subtotals.
WITH cm AS (SELECT customer_id, segment, state, city, array_to_string(list_transform(regexp_extract_all(region, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS region FROM customer_master)
SELECT CASE GROUPING(region, state, city) WHEN 7 THEN 'total' WHEN 3 THEN 'region' WHEN 1 THEN 'state' ELSE 'city' END AS level,
       region, state, city, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales, count(DISTINCT s.customer_id) AS customer_count
FROM order_lines s JOIN cm USING (customer_id) GROUP BY ROLLUP (region, state, city)

-- Net sales per repaired region, largest first.
WITH cm AS (SELECT customer_id, array_to_string(list_transform(regexp_extract_all(region, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS region FROM customer_master),
rt AS (SELECT c.region, CAST(sum(s.sales) AS DECIMAL(38,2)) AS total_regional_sales
       FROM order_lines s JOIN cm c ON s.customer_id = c.customer_id GROUP BY c.region)
SELECT region, total_regional_sales FROM rt ORDER BY total_regional_sales DESC NULLS FIRST, region ASC NULLS LAST

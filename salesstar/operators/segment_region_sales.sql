-- Net sales and buying customers by market segment and repaired region.
WITH cm AS (SELECT customer_id, segment, state, city, array_to_string(list_transform(regexp_extract_all(region, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS region FROM customer_master)
SELECT segment, region, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales, count(DISTINCT s.customer_id) AS customer_count
FROM order_lines s JOIN cm USING (customer_id) GROUP BY segment, region

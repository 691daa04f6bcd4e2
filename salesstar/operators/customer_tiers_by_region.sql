-- Buying customers per repaired region and value tier.
WITH cm AS (SELECT customer_id, array_to_string(list_transform(regexp_extract_all(region, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS region FROM customer_master),
t AS (SELECT customer_id, sum(sales) AS s, count(sales) AS n FROM order_lines
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT cm.region, CASE WHEN s >= 500 * n THEN 'High-Value' WHEN s >= 100 * n THEN 'Medium-Value' ELSE 'Low-Value' END AS customer_segment_aov, count(*) AS customer_count
FROM t JOIN cm ON t.customer_id = cm.customer_id GROUP BY 1, 2

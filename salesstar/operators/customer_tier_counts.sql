-- Customers per value tier, largest tier first.
WITH c AS (SELECT customer_id, sum(sales) AS s, count(sales) AS n FROM order_lines GROUP BY customer_id)
SELECT CASE WHEN s >= 500 * n THEN 'High-Value' WHEN s >= 100 * n THEN 'Medium-Value' ELSE 'Low-Value' END AS customer_segment_aov, count(customer_id) AS customer_count
FROM c GROUP BY 1 ORDER BY customer_count DESC

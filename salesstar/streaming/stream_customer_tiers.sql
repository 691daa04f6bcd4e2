-- Every buying customer's line count, mean line value and tier.
WITH c AS (SELECT customer_id, count(*) AS line_count, sum(sales) AS s, count(sales) AS n
           FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, line_count, CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / n END AS avg_order_value,
       CASE WHEN s >= 500 * n THEN 'High-Value' WHEN s >= 100 * n THEN 'Medium-Value' ELSE 'Low-Value' END AS customer_segment_aov
FROM c

-- One row per buying customer with tier and order gaps.
WITH o AS (SELECT customer_id, order_id, min(order_date) AS d FROM order_lines
           WHERE customer_id IS NOT NULL GROUP BY customer_id, order_id),
g AS (SELECT customer_id, count(d) AS dated, min(d) AS first_d, max(d) AS last_d FROM o GROUP BY customer_id),
c AS (SELECT customer_id, count(DISTINCT order_id) AS total_orders, sum(sales) AS s, count(sales) AS n
      FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, c.total_orders,
       CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / n END AS avg_order_value,
       CASE WHEN s >= 500 * n THEN 'High-Value' WHEN s >= 100 * n THEN 'Medium-Value' ELSE 'Low-Value' END AS customer_segment_aov,
       CASE WHEN dated >= 2 THEN CAST(last_d - first_d AS DOUBLE) / (dated - 1) END AS avg_days_between_orders
FROM c JOIN g ON c.customer_id = g.customer_id

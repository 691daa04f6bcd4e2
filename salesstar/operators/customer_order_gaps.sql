-- Mean days between each buying customer's consecutive dated orders.
WITH o AS (SELECT customer_id, order_id, min(order_date) AS d FROM order_lines
           WHERE customer_id IS NOT NULL GROUP BY customer_id, order_id)
SELECT customer_id,
       CASE WHEN count(d) >= 2 THEN CAST(max(d) - min(d) AS DOUBLE) / (count(d) - 1) END AS avg_days_between_orders
FROM o GROUP BY customer_id

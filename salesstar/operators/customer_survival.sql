WITH orders AS (
  SELECT customer_id, order_id, min(order_date) AS d FROM order_lines WHERE customer_id IS NOT NULL GROUP BY ALL HAVING d IS NOT NULL
), gaps AS (
  SELECT lead(d) OVER (PARTITION BY customer_id ORDER BY d, order_id) AS n, d FROM orders
), lengths AS (
  SELECT coalesce(n, (SELECT max(order_date) FROM order_lines)) - d AS gap_days, count(*) AS gaps, count(n) AS returned FROM gaps GROUP BY 1
), risk AS (
  SELECT gap_days, sum(gaps) OVER (ORDER BY gap_days DESC) AS at_risk, returned FROM lengths
)
SELECT CAST(gap_days AS INTEGER) AS gap_days, CAST(at_risk AS BIGINT) AS at_risk, returned,
  product(1 - returned / at_risk) OVER (ORDER BY gap_days) AS survival_probability
FROM risk WHERE returned > 0

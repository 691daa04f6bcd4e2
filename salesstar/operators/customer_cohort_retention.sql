-- Customers of each first-purchase month still buying in later months.
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS activity_month FROM order_lines
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(activity_month) AS cohort_month FROM a GROUP BY customer_id),
cells AS (SELECT c.cohort_month, a.activity_month, count(*) AS active_customers
          FROM a JOIN c ON a.customer_id = c.customer_id GROUP BY 1, 2),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cells.cohort_month,
       CAST(date_diff('month', cells.cohort_month, cells.activity_month) AS INTEGER) AS months_since,
       active_customers, cohort_size, CASE WHEN cohort_size <> 0 THEN CAST(CAST((CASE WHEN (active_customers < 0) <> (cohort_size < 0) THEN -1 ELSE 1 END) * ((20000 * abs(CAST(active_customers * 100 AS HUGEINT)) + abs(CAST(cohort_size * 100 AS HUGEINT))) // (2 * abs(CAST(cohort_size * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS retention_pct
FROM cells JOIN sizes ON cells.cohort_month = sizes.cohort_month

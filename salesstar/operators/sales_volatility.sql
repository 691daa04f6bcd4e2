-- Summary statistics of the month-over-month growth rates.
WITH mt AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, CAST(sum(sales) AS DECIMAL(38,2)) AS monthly_sales
       FROM order_lines GROUP BY 1),
tr AS (SELECT sales_month, monthly_sales,
              lag(monthly_sales) OVER (ORDER BY sales_month ASC NULLS LAST) AS prev,
              CAST(sum(monthly_sales) OVER (ORDER BY sales_month ASC NULLS LAST
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_sales
       FROM mt),
g AS (SELECT CASE WHEN prev <> 0 THEN CAST(monthly_sales - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS r FROM tr WHERE prev IS NOT NULL)
SELECT count(r) AS growth_count, avg(r) AS mean_growth, stddev_samp(r) AS stddev_growth,
       min(r) AS min_growth, max(r) AS max_growth
FROM g

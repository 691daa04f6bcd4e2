-- Per month: lines arriving before and after the books close.
WITH d AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, loaded_at, sales FROM order_lines WHERE order_date IS NOT NULL),
c AS (SELECT *, loaded_at < CAST(sales_month + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMP) AS on_time FROM d)
SELECT sales_month,
       count(*) FILTER (WHERE on_time) AS on_time_lines,
       CAST(sum(sales) FILTER (WHERE on_time) AS DECIMAL(38,2)) AS on_time_sales,
       count(*) FILTER (WHERE NOT on_time) AS late_lines,
       CAST(sum(sales) FILTER (WHERE NOT on_time) AS DECIMAL(38,2)) AS late_sales
FROM c GROUP BY sales_month

-- Each calendar month's mean monthly sales relative to all months.
WITH mt AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, sum(sales) AS monthly_sales FROM order_lines
            WHERE order_date IS NOT NULL GROUP BY 1 HAVING sum(sales) IS NOT NULL),
c AS (SELECT CAST(month(sales_month) AS INTEGER) AS calendar_month, count(*) AS month_count,
             avg(CAST(monthly_sales AS DOUBLE)) AS mean_monthly_sales FROM mt GROUP BY 1),
o AS (SELECT avg(CAST(monthly_sales AS DOUBLE)) AS overall FROM mt)
SELECT calendar_month, month_count, mean_monthly_sales,
       CASE WHEN overall <> 0 THEN mean_monthly_sales / overall END AS seasonal_index
FROM c, o ORDER BY calendar_month

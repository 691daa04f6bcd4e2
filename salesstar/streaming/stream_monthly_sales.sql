-- Line count and net sales per month, NULL date a month of its own.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, count(*) AS line_count, CAST(sum(sales) AS DECIMAL(38,2)) AS monthly_sales
FROM order_lines GROUP BY 1

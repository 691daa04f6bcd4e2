-- Per month: orders, customers, lines, net sales, mean order value.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, count(*) AS line_count,
       CAST(sum(sales) AS DECIMAL(38,2)) AS net_sales,
       CAST(sum(sales) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value
FROM order_lines GROUP BY 1

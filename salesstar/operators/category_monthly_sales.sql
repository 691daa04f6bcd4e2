-- Monthly net sales per category with a running total.
WITH m AS (SELECT p.category, CAST(date_trunc('month', order_date) AS DATE) AS sales_month, CAST(sum(s.sales) AS DECIMAL(38,2)) AS monthly_sales
           FROM order_lines s JOIN product_catalog p ON s.product_id = p.product_id GROUP BY 1, 2)
SELECT category, sales_month, monthly_sales,
       CAST(sum(monthly_sales) OVER (PARTITION BY category ORDER BY sales_month ASC NULLS LAST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_sales
FROM m

-- Monthly net sales with a running total.
WITH mt AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, CAST(sum(sales) AS DECIMAL(38,2)) AS monthly_sales
       FROM order_lines GROUP BY 1),
tr AS (SELECT sales_month, monthly_sales,
              lag(monthly_sales) OVER (ORDER BY sales_month ASC NULLS LAST) AS prev,
              CAST(sum(monthly_sales) OVER (ORDER BY sales_month ASC NULLS LAST
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_sales
       FROM mt)
SELECT sales_month, monthly_sales, cumulative_sales FROM tr ORDER BY sales_month ASC NULLS LAST

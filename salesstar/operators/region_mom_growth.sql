-- Month-over-month growth of net sales within each region.
WITH cm AS (SELECT customer_id, array_to_string(list_transform(regexp_extract_all(region, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS region FROM customer_master),
m AS (SELECT c.region, CAST(date_trunc('month', order_date) AS DATE) AS sales_month, CAST(sum(s.sales) AS DECIMAL(38,2)) AS monthly_sales
      FROM order_lines s JOIN cm c ON s.customer_id = c.customer_id GROUP BY 1, 2),
l AS (SELECT *, lag(monthly_sales) OVER (PARTITION BY region ORDER BY sales_month ASC NULLS LAST) AS prev FROM m)
SELECT region, sales_month, monthly_sales,
       CASE WHEN prev <> 0 THEN CAST(monthly_sales - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS mom_growth_rate
FROM l

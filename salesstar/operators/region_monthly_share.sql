-- Each region's percentage of the month's net sales.
WITH cm AS (SELECT customer_id, array_to_string(list_transform(regexp_extract_all(region, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS region FROM customer_master),
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, c.region, CAST(sum(s.sales) AS DECIMAL(38,2)) AS monthly_regional_sales
      FROM order_lines s JOIN cm c ON s.customer_id = c.customer_id GROUP BY 1, 2),
r AS (SELECT *, CAST(sum(monthly_regional_sales) OVER (PARTITION BY sales_month) AS DECIMAL(38,2)) AS total_company_sales FROM m)
SELECT sales_month, region, monthly_regional_sales, total_company_sales,
       CASE WHEN total_company_sales <> 0 THEN CAST(CAST((CASE WHEN (monthly_regional_sales < 0) <> (total_company_sales < 0) THEN -1 ELSE 1 END) * ((20000 * abs(CAST(monthly_regional_sales * 100 AS HUGEINT)) + abs(CAST(total_company_sales * 100 AS HUGEINT))) // (2 * abs(CAST(total_company_sales * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS region_contribution_pct
FROM r ORDER BY sales_month ASC NULLS LAST, region_contribution_pct DESC NULLS FIRST

-- Each region's share of all regional net sales.
WITH cm AS (SELECT customer_id, array_to_string(list_transform(regexp_extract_all(region, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS region FROM customer_master),
rt AS (SELECT c.region, CAST(sum(s.sales) AS DECIMAL(38,2)) AS total_regional_sales
       FROM order_lines s JOIN cm c ON s.customer_id = c.customer_id GROUP BY c.region),
r AS (SELECT *, CAST(sum(total_regional_sales) OVER () AS DECIMAL(38,2)) AS grand FROM rt)
SELECT region, total_regional_sales, CASE WHEN grand <> 0 THEN CAST(CAST((CASE WHEN (total_regional_sales < 0) <> (grand < 0) THEN -1 ELSE 1 END) * ((20000 * abs(CAST(total_regional_sales * 100 AS HUGEINT)) + abs(CAST(grand * 100 AS HUGEINT))) // (2 * abs(CAST(grand * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS share_pct FROM r
ORDER BY total_regional_sales DESC NULLS FIRST, region ASC NULLS LAST

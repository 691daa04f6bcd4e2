-- Each category's net sales and share of all matched sales.
WITH c AS (SELECT p.category, CAST(sum(s.sales) AS DECIMAL(38,2)) AS total_sales
           FROM order_lines s JOIN product_catalog p ON s.product_id = p.product_id GROUP BY p.category),
r AS (SELECT *, CAST(sum(total_sales) OVER () AS DECIMAL(38,2)) AS grand FROM c)
SELECT category, total_sales, CASE WHEN grand <> 0 THEN CAST(CAST((CASE WHEN (total_sales < 0) <> (grand < 0) THEN -1 ELSE 1 END) * ((20000 * abs(CAST(total_sales * 100 AS HUGEINT)) + abs(CAST(grand * 100 AS HUGEINT))) // (2 * abs(CAST(grand * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS share_pct FROM r
ORDER BY total_sales DESC NULLS FIRST, category ASC NULLS LAST

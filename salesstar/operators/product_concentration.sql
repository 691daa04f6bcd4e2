-- Share of net sales held by the ten best sellers.
WITH g AS (SELECT p.product_name, p.category, CAST(sum(s.sales) AS DECIMAL(38,2)) AS total_revenue
      FROM order_lines s JOIN product_catalog p ON s.product_id = p.product_id
      GROUP BY p.product_name, p.category),
t AS (SELECT CAST(sum(total_revenue) AS DECIMAL(38,2)) AS top_revenue
      FROM (SELECT total_revenue FROM g ORDER BY total_revenue DESC NULLS FIRST, product_name ASC NULLS LAST, category ASC NULLS LAST LIMIT 10)),
a AS (SELECT CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue FROM g)
SELECT top_revenue, total_revenue, CASE WHEN total_revenue <> 0 THEN CAST(CAST((CASE WHEN (top_revenue < 0) <> (total_revenue < 0) THEN -1 ELSE 1 END) * ((20000 * abs(CAST(top_revenue * 100 AS HUGEINT)) + abs(CAST(total_revenue * 100 AS HUGEINT))) // (2 * abs(CAST(total_revenue * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS top_share_pct FROM t, a

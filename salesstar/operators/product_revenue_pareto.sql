-- Every product group ranked, with its cumulative revenue share.
WITH g AS (SELECT p.product_name, p.category, CAST(sum(s.sales) AS DECIMAL(38,2)) AS total_revenue
      FROM order_lines s JOIN product_catalog p ON s.product_id = p.product_id
      GROUP BY p.product_name, p.category),
r AS (SELECT *, row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, product_name ASC NULLS LAST, category ASC NULLS LAST) AS position,
             CAST(sum(total_revenue) OVER (ORDER BY total_revenue DESC NULLS FIRST, product_name ASC NULLS LAST, category ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                  AS DECIMAL(38,2)) AS running,
             CAST(sum(total_revenue) OVER () AS DECIMAL(38,2)) AS grand
      FROM g)
SELECT product_name, category, total_revenue, position, CASE WHEN grand <> 0 THEN CAST(CAST((CASE WHEN (running < 0) <> (grand < 0) THEN -1 ELSE 1 END) * ((20000 * abs(CAST(running * 100 AS HUGEINT)) + abs(CAST(grand * 100 AS HUGEINT))) // (2 * abs(CAST(grand * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS cumulative_share_pct
FROM r ORDER BY position

-- The ten best-selling product groups.
WITH g AS (SELECT p.product_name, p.category, CAST(sum(s.sales) AS DECIMAL(38,2)) AS total_revenue
      FROM order_lines s JOIN product_catalog p ON s.product_id = p.product_id
      GROUP BY p.product_name, p.category)
SELECT product_name, category, total_revenue FROM g ORDER BY total_revenue DESC NULLS FIRST, product_name ASC NULLS LAST, category ASC NULLS LAST LIMIT 10

-- Product groups ranked third or better in their category.
WITH g AS (SELECT p.category, p.product_name, CAST(sum(s.sales) AS DECIMAL(38,2)) AS total_sales
           FROM order_lines s JOIN product_catalog p ON s.product_id = p.product_id
           GROUP BY p.category, p.product_name),
r AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS FIRST) AS rk FROM g)
SELECT category, product_name, total_sales FROM r WHERE rk <= 3
ORDER BY category ASC NULLS LAST, rk, product_name ASC NULLS LAST

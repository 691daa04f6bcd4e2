-- Net sales of every sub-category and its share of its category, halves rounded away from zero.
WITH t AS (SELECT category, sub_category, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales
           FROM order_lines JOIN product_catalog USING (product_id) GROUP BY ALL),
c AS (SELECT *, CAST(total_sales * 100 AS HUGEINT) AS part, CAST(sum(total_sales) OVER (PARTITION BY category) * 100 AS HUGEINT) AS whole FROM t)
SELECT category, sub_category, total_sales,
       CASE WHEN whole <> 0 THEN CAST(CAST((CASE WHEN (part < 0) <> (whole < 0) THEN -1 ELSE 1 END)
            * ((20000 * abs(part) + abs(whole)) // (2 * abs(whole))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS category_share_pct
FROM c

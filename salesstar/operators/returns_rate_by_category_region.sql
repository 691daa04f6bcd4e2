-- Gross sales, returns, net sales and return share per category and region.
WITH cm AS (SELECT customer_id, array_to_string(list_transform(regexp_extract_all(region, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS region FROM customer_master),
c AS (SELECT p.category, c.region,
             CAST(coalesce(sum(s.sales) FILTER (WHERE s.sales > 0), 0) AS DECIMAL(38,2)) AS gross_sales,
             CAST(coalesce(sum(s.sales) FILTER (WHERE s.sales < 0), 0) AS DECIMAL(38,2)) AS returns_value,
             CAST(sum(s.sales) AS DECIMAL(38,2)) AS net_sales
      FROM order_lines s
      JOIN product_catalog p ON s.product_id = p.product_id
      JOIN cm c ON s.customer_id = c.customer_id
      GROUP BY p.category, c.region),
r AS (SELECT *, -returns_value AS returned FROM c)
SELECT category, region, gross_sales, returns_value, net_sales, CASE WHEN gross_sales <> 0 THEN CAST(CAST((CASE WHEN (returned < 0) <> (gross_sales < 0) THEN -1 ELSE 1 END) * ((20000 * abs(CAST(returned * 100 AS HUGEINT)) + abs(CAST(gross_sales * 100 AS HUGEINT))) // (2 * abs(CAST(gross_sales * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS return_rate_pct
FROM r

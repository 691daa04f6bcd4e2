-- Every raw region spelling with its repaired form, customers and sales.
WITH per_customer AS (SELECT customer_id, sum(sales) AS s FROM order_lines GROUP BY customer_id),
sp AS (SELECT c.region AS raw_region, count(*) AS customer_count, CAST(sum(pc.s) AS DECIMAL(38,2)) AS line_sales
       FROM customer_master c LEFT JOIN per_customer pc ON c.customer_id = pc.customer_id
       GROUP BY c.region),
r AS (SELECT *, array_to_string(list_transform(regexp_extract_all(raw_region, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS repaired_region FROM sp)
SELECT raw_region, repaired_region, customer_count, line_sales,
       count(*) OVER (PARTITION BY repaired_region) AS variant_count
FROM r

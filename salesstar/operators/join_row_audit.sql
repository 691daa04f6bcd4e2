-- Lines kept by each inner join of the dashboard and its group count.
WITH cm AS (SELECT customer_id, array_to_string(list_transform(regexp_extract_all(region, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS region FROM customer_master),
j AS (SELECT p.product_id AS pp, p.category, c.customer_id AS cc, c.region
      FROM order_lines s
      LEFT JOIN product_catalog p ON s.product_id = p.product_id
      LEFT JOIN cm c ON s.customer_id = c.customer_id)
SELECT count(*) AS fact_rows,
       count(*) FILTER (WHERE pp IS NOT NULL) AS after_product_join,
       count(*) FILTER (WHERE pp IS NOT NULL AND cc IS NOT NULL) AS after_customer_join,
       (SELECT count(*) FROM (SELECT DISTINCT category, region FROM j
                              WHERE pp IS NOT NULL AND cc IS NOT NULL)) AS output_groups
FROM j

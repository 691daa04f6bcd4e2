-- Sales by the region of the customer's last change up to the order's day, else of the master row.
WITH lines AS (
  SELECT row_number() OVER () AS line, customer_id, order_date, sales FROM order_lines
  WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
), changed AS (
  SELECT l.line, l.sales, u.region,
         row_number() OVER (PARTITION BY l.line ORDER BY u.changed_at DESC, u.update_id DESC) AS place
  FROM lines l JOIN customer_updates u ON u.customer_id = l.customer_id AND CAST(u.changed_at AS DATE) <= l.order_date
), placed AS (
  SELECT sales, region FROM changed WHERE place = 1
  UNION ALL
  SELECT l.sales, c.region FROM lines l JOIN customer_master c USING (customer_id)
  WHERE l.line NOT IN (SELECT line FROM changed)
), repaired AS (
  SELECT sales, array_to_string(list_transform(regexp_extract_all(region, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
    lambda w: upper(w[1]) || lower(w[2:])), '') AS region FROM placed
)
SELECT region, CAST(sum(sales) AS DECIMAL(38,2)) AS total_regional_sales, count(*) AS line_count FROM repaired GROUP BY region

-- Rows that differ between the star from deliveries before July 2024 and the one from all deliveries.
WITH old_sales AS (SELECT * FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND loaded_at < TIMESTAMP '2024-07-01'
  QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY loaded_at DESC NULLS LAST, sales DESC NULLS LAST,
                             order_date DESC NULLS LAST, customer_id DESC NULLS LAST) = 1),
new_sales AS (SELECT * FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY loaded_at DESC NULLS LAST, sales DESC NULLS LAST,
                             order_date DESC NULLS LAST, customer_id DESC NULLS LAST) = 1),
old_customers AS (
  SELECT customer_id, customer_name, segment, city, state, region, update_id AS last_update_id FROM customer_updates WHERE changed_at < TIMESTAMP '2024-07-01'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
  UNION ALL
  SELECT customer_id, customer_name, segment, city, state, region, NULL FROM customer_master
  WHERE customer_id NOT IN (SELECT customer_id FROM customer_updates WHERE changed_at < TIMESTAMP '2024-07-01')),
new_customers AS (
  SELECT customer_id, customer_name, segment, city, state, region, update_id AS last_update_id FROM customer_updates
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
  UNION ALL
  SELECT customer_id, customer_name, segment, city, state, region, NULL FROM customer_master
  WHERE customer_id NOT IN (SELECT customer_id FROM customer_updates)),
compared AS (
  SELECT 'sales' AS table_name, NULL AS customer_id, coalesce(n.order_id, o.order_id) AS order_id, coalesce(n.product_id, o.product_id) AS product_id,
         CASE WHEN o.order_id IS NULL THEN 'added' WHEN n.order_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
         list_filter([CASE WHEN o.order_date IS DISTINCT FROM n.order_date THEN 'order_date' END,
         CASE WHEN o.customer_id IS DISTINCT FROM n.customer_id THEN 'customer_id' END,
         CASE WHEN o.sales IS DISTINCT FROM n.sales THEN 'sales' END,
         CASE WHEN o.loaded_at IS DISTINCT FROM n.loaded_at THEN 'loaded_at' END], lambda c: c IS NOT NULL) AS differs
  FROM old_sales o FULL JOIN new_sales n ON o.order_id = n.order_id AND o.product_id = n.product_id
  UNION ALL
  SELECT 'customers' AS table_name, coalesce(n.customer_id, o.customer_id) AS customer_id, NULL AS order_id, NULL AS product_id,
         CASE WHEN o.customer_id IS NULL THEN 'added' WHEN n.customer_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
         list_filter([CASE WHEN o.customer_name IS DISTINCT FROM n.customer_name THEN 'customer_name' END,
         CASE WHEN o.segment IS DISTINCT FROM n.segment THEN 'segment' END,
         CASE WHEN o.city IS DISTINCT FROM n.city THEN 'city' END,
         CASE WHEN o.state IS DISTINCT FROM n.state THEN 'state' END,
         CASE WHEN o.region IS DISTINCT FROM n.region THEN 'region' END,
         CASE WHEN o.last_update_id IS DISTINCT FROM n.last_update_id THEN 'last_update_id' END], lambda c: c IS NOT NULL) AS differs
  FROM old_customers o FULL JOIN new_customers n ON o.customer_id = n.customer_id)
SELECT table_name, customer_id, order_id, product_id, change, CASE WHEN change = 'changed' THEN differs ELSE [] END AS changed_columns
FROM compared WHERE change <> 'changed' OR len(differs) > 0

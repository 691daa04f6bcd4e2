-- Every order line with the first rule it breaks.
SELECT order_id, order_date, customer_id, product_id, sales, loaded_at,
  CASE WHEN s.product_id IS NULL THEN 'null_product_id'
       WHEN NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = s.product_id) THEN 'unknown_product'
       WHEN s.customer_id IS NULL THEN 'null_customer_id'
       WHEN NOT EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_id = s.customer_id) THEN 'unknown_customer'
       WHEN s.order_date IS NULL THEN 'null_order_date'
       WHEN s.sales IS NULL THEN 'null_sales'
  END AS reason
FROM order_lines s

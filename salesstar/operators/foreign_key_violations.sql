-- Order lines whose non-NULL product or customer id has no dimension row.
SELECT 'fk_product' AS constraint_name, order_id, order_date, customer_id, product_id, sales, loaded_at
FROM order_lines s
WHERE s.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = s.product_id)
UNION ALL
SELECT 'fk_customer' AS constraint_name, order_id, order_date, customer_id, product_id, sales, loaded_at
FROM order_lines s
WHERE s.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_id = s.customer_id)

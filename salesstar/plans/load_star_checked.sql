-- Failed checks of the delivered star (empty when it may be written).
WITH checks(check_name, table_name, violation_count) AS (
  SELECT 'pk_customer', 'customer_master', coalesce(sum(n), 0)
    FROM (SELECT count(*) AS n FROM customer_master WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
  UNION ALL SELECT 'pk_product', 'product_catalog', coalesce(sum(n), 0)
    FROM (SELECT count(*) AS n FROM product_catalog WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)
  UNION ALL SELECT 'pk_order_line', 'order_lines', coalesce(sum(n), 0)
    FROM (SELECT count(*) AS n FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
          GROUP BY order_id, product_id HAVING count(*) > 1)
  UNION ALL SELECT 'not_null_order_line', 'order_lines', count(*) FROM order_lines
    WHERE order_id IS NULL OR product_id IS NULL
  UNION ALL SELECT 'fk_product', 'order_lines', count(*) FROM order_lines s
    WHERE s.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = s.product_id)
  UNION ALL SELECT 'fk_customer', 'order_lines', count(*) FROM order_lines s
    WHERE s.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_id = s.customer_id)
  UNION ALL SELECT 'length_customer_master_customer_id', 'customer_master', count(*) FILTER (WHERE length(customer_id) > 30) FROM customer_master
  UNION ALL SELECT 'length_customer_master_customer_name', 'customer_master', count(*) FILTER (WHERE length(customer_name) > 30) FROM customer_master
  UNION ALL SELECT 'length_customer_master_segment', 'customer_master', count(*) FILTER (WHERE length(segment) > 30) FROM customer_master
  UNION ALL SELECT 'length_customer_master_city', 'customer_master', count(*) FILTER (WHERE length(city) > 30) FROM customer_master
  UNION ALL SELECT 'length_customer_master_state', 'customer_master', count(*) FILTER (WHERE length(state) > 30) FROM customer_master
  UNION ALL SELECT 'length_customer_master_region', 'customer_master', count(*) FILTER (WHERE length(region) > 30) FROM customer_master
  UNION ALL SELECT 'length_product_catalog_product_id', 'product_catalog', count(*) FILTER (WHERE length(product_id) > 30) FROM product_catalog
  UNION ALL SELECT 'length_product_catalog_category', 'product_catalog', count(*) FILTER (WHERE length(category) > 30) FROM product_catalog
  UNION ALL SELECT 'length_product_catalog_sub_category', 'product_catalog', count(*) FILTER (WHERE length(sub_category) > 30) FROM product_catalog
  UNION ALL SELECT 'length_product_catalog_product_name', 'product_catalog', count(*) FILTER (WHERE length(product_name) > 130) FROM product_catalog
  UNION ALL SELECT 'length_order_lines_order_id', 'order_lines', count(*) FILTER (WHERE length(order_id) > 30) FROM order_lines
  UNION ALL SELECT 'length_order_lines_customer_id', 'order_lines', count(*) FILTER (WHERE length(customer_id) > 30) FROM order_lines
  UNION ALL SELECT 'length_order_lines_product_id', 'order_lines', count(*) FILTER (WHERE length(product_id) > 30) FROM order_lines
)
SELECT check_name, table_name, CAST(violation_count AS BIGINT) AS violation_count FROM checks WHERE violation_count > 0

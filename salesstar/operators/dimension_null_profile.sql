-- NULLs per column of both dimension tables.
SELECT 'customer_master' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM customer_master
UNION ALL
SELECT 'customer_master' AS table_name, 'customer_name' AS column_name, count(*) FILTER (WHERE customer_name IS NULL) AS null_count FROM customer_master
UNION ALL
SELECT 'customer_master' AS table_name, 'segment' AS column_name, count(*) FILTER (WHERE segment IS NULL) AS null_count FROM customer_master
UNION ALL
SELECT 'customer_master' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS null_count FROM customer_master
UNION ALL
SELECT 'customer_master' AS table_name, 'state' AS column_name, count(*) FILTER (WHERE state IS NULL) AS null_count FROM customer_master
UNION ALL
SELECT 'customer_master' AS table_name, 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS null_count FROM customer_master
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS null_count FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'sub_category' AS column_name, count(*) FILTER (WHERE sub_category IS NULL) AS null_count FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS null_count FROM product_catalog

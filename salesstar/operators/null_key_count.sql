-- Order lines missing a product id or a customer id.
SELECT count(*) FILTER (WHERE product_id IS NULL OR customer_id IS NULL) AS null_key_count FROM order_lines

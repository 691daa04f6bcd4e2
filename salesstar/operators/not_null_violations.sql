-- Order lines missing order_id or product_id.
SELECT order_id, order_date, customer_id, product_id, sales, loaded_at FROM order_lines WHERE order_id IS NULL OR product_id IS NULL

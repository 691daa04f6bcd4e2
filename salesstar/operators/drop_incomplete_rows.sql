-- Order lines with no NULL value.
SELECT order_id, order_date, customer_id, product_id, sales, loaded_at FROM order_lines
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL
  AND product_id IS NOT NULL AND sales IS NOT NULL AND loaded_at IS NOT NULL

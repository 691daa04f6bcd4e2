-- Every return or cancellation line.
SELECT order_id, order_date, customer_id, product_id, sales, loaded_at FROM order_lines WHERE sales < 0

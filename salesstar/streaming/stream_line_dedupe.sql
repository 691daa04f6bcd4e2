-- Each distinct order line once.
SELECT DISTINCT order_id, order_date, customer_id, product_id, sales, loaded_at FROM order_lines

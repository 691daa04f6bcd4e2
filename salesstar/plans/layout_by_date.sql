-- The fact as stored partitioned by order month.
SELECT order_id, order_date, customer_id, product_id, sales, loaded_at, CAST(date_trunc('month', order_date) AS DATE) AS sales_month FROM order_lines

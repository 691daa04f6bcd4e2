-- One row per order with date, lines, products, customers, net total.
SELECT order_id, min(order_date) AS order_date, count(*) AS line_count,
       count(DISTINCT product_id) AS product_count, count(DISTINCT customer_id) AS customer_count,
       CAST(sum(sales) AS DECIMAL(38,2)) AS order_total
FROM order_lines GROUP BY order_id

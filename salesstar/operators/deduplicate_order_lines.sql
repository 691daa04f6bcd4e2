-- Latest delivered version of each (order, product).
SELECT order_id, order_date, customer_id, product_id, sales, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id
    ORDER BY loaded_at DESC NULLS LAST, sales DESC NULLS LAST, order_date DESC NULLS LAST,
             customer_id DESC NULLS LAST) AS rn
  FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
WHERE rn = 1

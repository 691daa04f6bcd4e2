WITH lines AS (
  SELECT * FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, product_id
    ORDER BY loaded_at DESC NULLS LAST, sales DESC NULLS LAST, order_date DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
), usable AS (SELECT * FROM lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND sales IS NOT NULL)
SELECT r.order_id, r.product_id, r.customer_id, r.order_date AS return_date, r.sales AS return_amount,
  p.order_id AS purchase_order_id, p.order_date AS purchase_date, p.sales AS purchase_amount,
  CAST(r.order_date - p.order_date AS INTEGER) AS days_kept
FROM usable r LEFT JOIN usable p ON p.sales > 0 AND p.customer_id = r.customer_id AND p.product_id = r.product_id
  AND p.order_id <> r.order_id AND p.order_date <= r.order_date
WHERE r.sales < 0
QUALIFY row_number() OVER (PARTITION BY r.order_id, r.product_id ORDER BY p.order_date DESC NULLS LAST, p.order_id DESC NULLS LAST) = 1

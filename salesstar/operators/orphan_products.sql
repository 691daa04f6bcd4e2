-- Order lines whose product id matches no product.
SELECT s.order_id, s.product_id FROM order_lines s
WHERE NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = s.product_id)

-- Order lines whose customer id matches no customer.
SELECT s.order_id, s.customer_id FROM order_lines s
WHERE NOT EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_id = s.customer_id)

-- Orders that hold two products, and how far beyond chance.
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
popular AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, order_count,
       order_count * (SELECT count(DISTINCT order_id) FROM held)::DOUBLE / (pa.n * pb.n) AS lift
FROM pairs JOIN popular pa ON pa.product_id = product_a JOIN popular pb ON pb.product_id = product_b

-- Surplus order lines: complete keys minus distinct complete keys.
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_count
FROM (SELECT count(*) AS n FROM order_lines
      WHERE order_id IS NOT NULL AND product_id IS NOT NULL
      GROUP BY order_id, product_id)

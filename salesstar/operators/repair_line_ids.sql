WITH written AS (
  SELECT 'customer_id' AS id_column, customer_id AS w FROM order_lines UNION ALL SELECT 'customer_id', customer_id FROM keyed_lines
  UNION ALL SELECT 'product_id', product_id FROM order_lines UNION ALL SELECT 'product_id', product_id FROM keyed_lines
), ids AS (
  SELECT 'customer_id' AS id_column, customer_id AS id FROM customer_master UNION ALL SELECT 'product_id', product_id FROM product_catalog
), unknown AS (
  SELECT id_column, w, count(*) AS line_count FROM written WHERE w IS NOT NULL AND (id_column, w) NOT IN (SELECT id_column, id FROM ids) GROUP BY ALL
), near AS (
  SELECT u.id_column, w, id, damerau_levenshtein(upper(trim(w, ' ')), upper(trim(id, ' '))) AS d
  FROM unknown u JOIN ids i ON u.id_column = i.id_column AND trim(w, ' ') <> '' AND abs(length(trim(w, ' ')) - length(trim(id, ' '))) <= 1
  WHERE d <= 1
), best AS (
  SELECT id_column, w, min(d) AS d, count(*) AS n, min(id) AS id
  FROM (SELECT * FROM near QUALIFY d = min(d) OVER (PARTITION BY id_column, w)) GROUP BY id_column, w
)
SELECT id_column, w AS written_id, CASE WHEN n = 1 THEN id END AS repaired_id,
  CASE WHEN n IS NULL THEN 'none' WHEN n > 1 THEN 'ambiguous' WHEN d = 0 THEN 'spelling' ELSE 'slip' END AS match, line_count
FROM unknown LEFT JOIN best USING (id_column, w)

WITH ranked AS (
  SELECT DISTINCT target, file_name, line_no, line FROM dimension_files WHERE target IN ('customers', 'products')
), formed AS (
  SELECT *, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
    lambda f: nullif(trim(CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END, ' '), '')) AS f
  FROM ranked WHERE regexp_full_match(line, '("(?:[^"]|"")*"|[^,"]*)(,("(?:[^"]|"")*"|[^,"]*))*', 's')
), fitting AS (
  SELECT * FROM formed
  WHERE f[1] IS NOT NULL AND len(f) = CASE target WHEN 'customers' THEN 6 ELSE 4 END
    AND len(list_filter(f[1:3], lambda x: length(x) > 30)) = 0
    AND CASE target WHEN 'customers' THEN len(list_filter(f[4:6], lambda x: length(x) > 30)) = 0
        ELSE coalesce(length(f[4]), 0) <= 130 END
), latest AS (
  SELECT * FROM fitting QUALIFY row_number() OVER (PARTITION BY target, f[1] ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT target, f[1] AS id, CASE target WHEN 'customers' THEN f[2] ELSE f[4] END AS name,
  CASE target WHEN 'customers' THEN f[3] END AS segment, CASE target WHEN 'customers' THEN f[4] END AS city,
  CASE target WHEN 'customers' THEN f[5] END AS state, CASE target WHEN 'customers' THEN f[6] END AS region,
  CASE target WHEN 'products' THEN f[2] END AS category, CASE target WHEN 'products' THEN f[3] END AS sub_category
FROM latest

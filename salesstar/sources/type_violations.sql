-- Raw uploaded values that do not fit their declared type, per field.
WITH t AS (SELECT file_name, line_no, trim(order_id, ' ') AS o, trim(order_date, ' ') AS d,
              trim(customer_id, ' ') AS c, trim(product_id, ' ') AS p, trim(sales, ' ') AS s
       FROM line_uploads),
v AS (SELECT *,
        CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS dt,
        CASE WHEN regexp_full_match(s, '-?[0-9]+(\.[0-9]+)?')
             THEN round(TRY_CAST(s AS DECIMAL(38,18)), 2) END AS amt
      FROM t)
SELECT 'order_id' AS column_name, count(*) FILTER (WHERE length(o) > 30) AS violation_count FROM v
UNION ALL SELECT 'order_date', count(*) FILTER (WHERE d IS NOT NULL AND dt IS NULL) FROM v
UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE length(c) > 30) FROM v
UNION ALL SELECT 'product_id', count(*) FILTER (WHERE length(p) > 30) FROM v
UNION ALL SELECT 'sales', count(*) FILTER (WHERE s IS NOT NULL AND (amt IS NULL OR abs(amt) > 99999999.99)) FROM v

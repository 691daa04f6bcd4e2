-- The fact loaded from every upload file once.
WITH t AS (SELECT file_name, line_no, trim(order_id, ' ') AS o, trim(order_date, ' ') AS d,
              trim(customer_id, ' ') AS c, trim(product_id, ' ') AS p, trim(sales, ' ') AS s
       FROM line_uploads),
v AS (SELECT *,
        CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS dt,
        CASE WHEN regexp_full_match(s, '-?[0-9]+(\.[0-9]+)?')
             THEN round(TRY_CAST(s AS DECIMAL(38,18)), 2) END AS amt
      FROM t),
dl AS (SELECT DISTINCT ON (file_name, line_no) * FROM v),
j AS (SELECT *,
        CASE WHEN o IS NULL OR o = '' OR length(o) > 30 THEN 'order_id'
             WHEN dt IS NULL THEN 'order_date'
             WHEN c IS NOT NULL AND c <> '' AND length(c) > 30 THEN 'customer_id'
             WHEN p IS NULL OR p = '' OR length(p) > 30 THEN 'product_id'
             WHEN amt IS NULL OR abs(amt) > 99999999.99 THEN 'sales'
        END AS reason
      FROM dl)
SELECT file_name, line_no, o AS order_id, dt AS order_date, CASE WHEN c <> '' THEN c END AS customer_id, p AS product_id,
       CAST(amt AS DECIMAL(10,2)) AS sales FROM j WHERE reason IS NULL

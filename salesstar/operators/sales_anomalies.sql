WITH monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, sum(sales) AS s FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1 HAVING s IS NOT NULL
), season AS (
  SELECT month(m) AS cm, avg(CAST(s AS DOUBLE)) / nullif((SELECT avg(CAST(s AS DOUBLE)) FROM monthly), 0) AS i FROM monthly GROUP BY 1
), days AS (
  SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS d FROM order_lines
), sums AS (SELECT order_date, sum(sales) AS s FROM order_lines GROUP BY 1), adjusted AS (
  SELECT d, CAST(coalesce(s, 0) AS DECIMAL(38, 2)) AS daily, CASE WHEN i > 0 THEN i ELSE 1 END AS i, CAST(daily AS DOUBLE) / CASE WHEN i > 0 THEN i ELSE 1 END AS a
  FROM days LEFT JOIN sums ON order_date = d LEFT JOIN season ON cm = month(d)
), norms AS (
  SELECT x.d, any_value(x.daily) AS daily, any_value(x.i) AS i, any_value(x.a) AS a, median(y.a) AS norm
  FROM adjusted x JOIN adjusted y ON abs(x.d - y.d) IN (7, 14, 21, 28) GROUP BY x.d
)
SELECT d AS order_date, daily AS daily_sales, norm * i AS expected_sales FROM norms
WHERE abs(a - norm) > 5 * (SELECT median(abs(a - norm)) FROM norms)

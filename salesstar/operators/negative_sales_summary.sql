-- Count and total of the return lines.
SELECT count(*) AS negative_sales_count, CAST(sum(sales) AS DECIMAL(38,2)) AS total_negative_value
FROM order_lines WHERE sales < 0

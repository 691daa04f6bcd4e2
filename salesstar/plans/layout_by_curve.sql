-- The stored fact holds exactly the delivered rows.
SELECT * FROM order_lines

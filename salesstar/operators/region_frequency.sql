-- Customers per exact region spelling used at least twice.
SELECT region, count(*) AS count FROM customer_master GROUP BY region HAVING count(*) >= 2
ORDER BY count DESC

-- Dated version history of each customer.
WITH u AS (SELECT DISTINCT * FROM customer_updates)
SELECT update_id, customer_id, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to,
       lead(update_id) OVER w IS NULL AS is_current,
       segment, region
FROM u WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at, update_id)

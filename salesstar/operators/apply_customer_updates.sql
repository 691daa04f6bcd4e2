-- The master upserted with each customer's latest change.
WITH u AS (SELECT DISTINCT * FROM customer_updates),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY changed_at DESC, update_id DESC) AS rn FROM u) WHERE rn = 1)
SELECT coalesce(l.customer_id, m.customer_id) AS customer_id,
       CASE WHEN l.update_id IS NOT NULL THEN l.customer_name ELSE m.customer_name END AS customer_name,
       CASE WHEN l.update_id IS NOT NULL THEN l.segment ELSE m.segment END AS segment,
       CASE WHEN l.update_id IS NOT NULL THEN l.city ELSE m.city END AS city,
       CASE WHEN l.update_id IS NOT NULL THEN l.state ELSE m.state END AS state,
       CASE WHEN l.update_id IS NOT NULL THEN l.region ELSE m.region END AS region,
       l.update_id AS last_update_id
FROM customer_master m FULL OUTER JOIN l ON m.customer_id = l.customer_id

-- Region spellings that differ from another only by case.
WITH s AS (SELECT region, lower(region) AS region_key, count(*) AS count
           FROM customer_master WHERE region IS NOT NULL GROUP BY region)
SELECT region_key, region, count FROM s
WHERE region_key IN (SELECT region_key FROM s GROUP BY region_key HAVING count(*) > 1)

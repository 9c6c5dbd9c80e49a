SELECT source_system, count(*) AS rows, count(DISTINCT customer_id) AS distinct_keys
FROM customer_batch GROUP BY source_system

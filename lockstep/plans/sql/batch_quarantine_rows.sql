WITH p AS (SELECT DISTINCT customer_id, first_name, last_name, email, address, timestamp FROM customer_batch WHERE customer_id IS NOT NULL),
bad AS (SELECT customer_id FROM p GROUP BY customer_id HAVING count(*) > 1)
SELECT *, CASE WHEN customer_id IS NULL THEN 'null_key' ELSE 'conflicting_key' END AS reason FROM customer_batch
WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM bad)

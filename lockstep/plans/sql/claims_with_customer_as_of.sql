WITH claims AS (SELECT DISTINCT load_id, claim_id, status, reserve_amount, paid_amount, customer_id FROM claim_snapshots),
customers AS (SELECT DISTINCT load_id AS customer_load_id, customer_id, first_name, last_name, email, phone_number, address FROM customer_extracts)
SELECT c.load_id, c.claim_id, c.status, c.reserve_amount, c.paid_amount, c.customer_id,
       CASE WHEN k.customer_load_id IS NULL THEN 'unknown' WHEN k.customer_load_id = c.load_id THEN 'live' ELSE 'deleted' END AS customer_state,
       k.customer_load_id, k.first_name, k.last_name, k.email, k.phone_number, k.address
FROM claims c ASOF LEFT JOIN customers k ON c.customer_id = k.customer_id AND c.load_id >= k.customer_load_id

WITH l AS (SELECT DISTINCT claim_id, customer_id, status FROM claim_snapshots WHERE load_id = (SELECT max(load_id) FROM claim_snapshots)),
c AS (SELECT customer_id, count(*) AS claims FROM l WHERE upper(trim(status)) IN ('OPEN', 'PENDING') GROUP BY customer_id)
SELECT (row_number() OVER (ORDER BY claims DESC, customer_id))::INTEGER AS rank, customer_id, claims
FROM c ORDER BY claims DESC, customer_id LIMIT 10

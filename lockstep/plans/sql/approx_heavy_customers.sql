SELECT customer_id, count(*) / (SELECT count(*) FROM claim_snapshots)::DOUBLE AS share
FROM claim_snapshots GROUP BY customer_id HAVING count(*) / (SELECT count(*) FROM claim_snapshots)::DOUBLE >= 0.01

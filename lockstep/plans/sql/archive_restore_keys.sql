SELECT * FROM stage_customer
UNION ALL
(SELECT * REPLACE (0 AS is_deleted, TIMESTAMPTZ '2024-07-04 02:00:00+00' AS row_inserted_time, TIMESTAMPTZ '2024-07-04 02:00:00+00' AS row_updated_time)
 FROM (SELECT * FROM stage_customer_deleted_rows QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_updated_time DESC) = 1)
 WHERE customer_id IN (SELECT customer_id FROM claim_snapshots) AND customer_id NOT IN (SELECT customer_id FROM stage_customer))

WITH b AS (SELECT DISTINCT customer_id, first_name, last_name, email, address, timestamp FROM customer_batch WHERE customer_id IS NOT NULL),
top AS (SELECT * FROM b WHERE timestamp = (SELECT max(timestamp) FROM b b2 WHERE b2.customer_id = b.customer_id)),
w AS (SELECT * FROM top WHERE customer_id IN (SELECT customer_id FROM top GROUP BY customer_id HAVING count(*) = 1))
SELECT coalesce(t.customer_id, w.customer_id) AS customer_id,
       CASE WHEN t.customer_id IS NULL OR w.timestamp > t.timestamp THEN w.first_name ELSE t.first_name END AS first_name,
       CASE WHEN t.customer_id IS NULL OR w.timestamp > t.timestamp THEN w.last_name ELSE t.last_name END AS last_name,
       CASE WHEN t.customer_id IS NULL OR w.timestamp > t.timestamp THEN w.email ELSE t.email END AS email,
       t.phone_number AS phone_number,
       CASE WHEN t.customer_id IS NULL OR w.timestamp > t.timestamp THEN w.address ELSE t.address END AS address,
       CASE WHEN t.customer_id IS NULL OR w.timestamp > t.timestamp THEN w.timestamp ELSE t.timestamp END AS timestamp,
       0 AS is_deleted,
       CASE WHEN t.customer_id IS NULL THEN TIMESTAMPTZ '2024-07-01 02:00:00+00' ELSE t.row_inserted_time END AS row_inserted_time,
       CASE WHEN t.customer_id IS NULL OR w.timestamp > t.timestamp THEN TIMESTAMPTZ '2024-07-01 02:00:00+00' ELSE t.row_updated_time END AS row_updated_time
FROM stage_customer t FULL OUTER JOIN w ON t.customer_id = w.customer_id

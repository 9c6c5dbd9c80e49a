WITH p AS (SELECT DISTINCT customer_id, first_name, last_name, email, address, timestamp FROM customer_batch WHERE customer_id IS NOT NULL),
bad AS (SELECT customer_id FROM p GROUP BY customer_id HAVING count(*) > 1)
, w AS (SELECT * FROM p WHERE customer_id NOT IN (SELECT customer_id FROM bad)),
j AS (SELECT w AS w, t AS t, w.customer_id AS wk, t.customer_id AS tk FROM w FULL OUTER JOIN stage_customer t ON w.customer_id = t.customer_id),
c AS (SELECT *, CASE WHEN tk IS NULL THEN 'I' WHEN wk IS NULL THEN 'S' WHEN (w.first_name IS DISTINCT FROM t.first_name OR w.last_name IS DISTINCT FROM t.last_name OR w.email IS DISTINCT FROM t.email OR w.address IS DISTINCT FROM t.address OR w.timestamp IS DISTINCT FROM t.timestamp) THEN 'U' ELSE 'S' END AS k FROM j)
SELECT coalesce(wk, tk) AS customer_id,
       CASE WHEN k IN ('I','U') THEN w.first_name ELSE t.first_name END AS first_name,
       CASE WHEN k IN ('I','U') THEN w.last_name ELSE t.last_name END AS last_name,
       CASE WHEN k IN ('I','U') THEN w.email ELSE t.email END AS email,
       t.phone_number AS phone_number,
       CASE WHEN k IN ('I','U') THEN w.address ELSE t.address END AS address,
       CASE WHEN k IN ('I','U') THEN w.timestamp ELSE t.timestamp END AS timestamp,
       0 AS is_deleted,
       CASE WHEN k = 'I' THEN TIMESTAMPTZ '2024-07-01 02:00:00+00' ELSE t.row_inserted_time END AS row_inserted_time,
       CASE WHEN k IN ('I','U') THEN TIMESTAMPTZ '2024-07-01 02:00:00+00' ELSE t.row_updated_time END AS row_updated_time
FROM c WHERE coalesce(wk, tk) IN (SELECT customer_id FROM customer_source)

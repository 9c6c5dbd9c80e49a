WITH s AS (SELECT DISTINCT * FROM customer_source),
j AS (SELECT s AS s, t AS t, s.customer_id AS sk, t.customer_id AS tk FROM s FULL OUTER JOIN stage_customer t ON s.customer_id = t.customer_id),
c AS (SELECT *, CASE WHEN tk IS NULL THEN 'I' WHEN sk IS NULL THEN 'G' WHEN (s.first_name IS DISTINCT FROM t.first_name OR s.last_name IS DISTINCT FROM t.last_name OR s.email IS DISTINCT FROM t.email OR s.phone_number IS DISTINCT FROM t.phone_number OR s.address IS DISTINCT FROM t.address OR s.timestamp IS DISTINCT FROM t.timestamp) THEN 'U' ELSE 'S' END AS k FROM j)
SELECT coalesce(sk, tk) AS customer_id,
       CASE WHEN k IN ('I','U') THEN s.first_name ELSE t.first_name END AS first_name,
       CASE WHEN k IN ('I','U') THEN s.last_name ELSE t.last_name END AS last_name,
       CASE WHEN k IN ('I','U') THEN s.email ELSE t.email END AS email,
       CASE WHEN k IN ('I','U') THEN s.phone_number ELSE t.phone_number END AS phone_number,
       CASE WHEN k IN ('I','U') THEN s.address ELSE t.address END AS address,
       CASE WHEN k IN ('I','U') THEN s.timestamp ELSE t.timestamp END AS timestamp,
       0 AS is_deleted,
       CASE WHEN k = 'I' THEN TIMESTAMPTZ '2024-07-01 02:00:00+00' ELSE t.row_inserted_time END AS row_inserted_time,
       CASE WHEN k IN ('I','U') THEN TIMESTAMPTZ '2024-07-01 02:00:00+00' ELSE t.row_updated_time END AS row_updated_time
FROM c WHERE k != 'G'

WITH source AS (SELECT DISTINCT * FROM customer_source),
stage AS (
    SELECT s.*, 0 AS is_deleted,
           CASE WHEN t.customer_id IS NULL THEN TIMESTAMPTZ '2024-07-01 02:00:00+00' ELSE t.row_inserted_time END AS row_inserted_time,
           CASE WHEN t.customer_id IS NULL
                  OR row(s.first_name, s.last_name, s.email, s.phone_number, s.address, s."timestamp")
                     IS DISTINCT FROM row(t.first_name, t.last_name, t.email, t.phone_number, t.address, t."timestamp")
                THEN TIMESTAMPTZ '2024-07-01 02:00:00+00' ELSE t.row_updated_time END AS row_updated_time
    FROM source s LEFT JOIN stage_customer t USING (customer_id)),
archive AS (
    SELECT * FROM stage_customer_deleted_rows
    UNION ALL
    SELECT * REPLACE (1 AS is_deleted, TIMESTAMPTZ '2024-07-01 02:00:00+00' AS row_updated_time) FROM stage_customer
    WHERE customer_id NOT IN (SELECT customer_id FROM source))
SELECT * FROM stage
UNION ALL
(SELECT * FROM archive WHERE customer_id NOT IN (SELECT customer_id FROM source)
 QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_updated_time DESC) = 1)

WITH deletions AS (
    SELECT customer_id, updated_time AS deleted_at FROM customer_target WHERE is_deleted
    UNION ALL SELECT customer_id, row_updated_time FROM stage_customer_deleted_rows),
erased AS (
    SELECT customer_id FROM deletions WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING max(deleted_at) <= TIMESTAMPTZ '2024-04-02 02:00:00+00'
    EXCEPT SELECT customer_id FROM customer_source
    EXCEPT SELECT customer_id FROM stage_customer
    EXCEPT SELECT customer_id FROM customer_target WHERE NOT is_deleted),
rows AS (
    SELECT 'customer_target' AS table_name, customer_id, first_name, last_name, email, phone_number, address, "timestamp" FROM customer_target
    UNION ALL
    SELECT 'stage_customer_deleted_rows', customer_id, first_name, last_name, email, phone_number, address, "timestamp" FROM stage_customer_deleted_rows)
SELECT table_name, customer_id, CASE WHEN e.customer_id IS NULL THEN first_name END AS first_name, CASE WHEN e.customer_id IS NULL THEN last_name END AS last_name,
       CASE WHEN e.customer_id IS NULL THEN email END AS email, CASE WHEN e.customer_id IS NULL THEN phone_number END AS phone_number,
       CASE WHEN e.customer_id IS NULL THEN address END AS address, "timestamp"
FROM rows LEFT JOIN erased e USING (customer_id)

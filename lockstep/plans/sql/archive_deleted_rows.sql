SELECT * FROM stage_customer_deleted_rows
UNION ALL
SELECT customer_id, first_name, last_name, email, phone_number, address, timestamp, 1 AS is_deleted, row_inserted_time, TIMESTAMPTZ '2024-07-01 02:00:00+00' AS row_updated_time FROM stage_customer t
WHERE NOT EXISTS (SELECT 1 FROM customer_source s WHERE s.customer_id = t.customer_id)

SELECT *, 0 AS is_deleted, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS row_inserted_time, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS row_updated_time FROM customer_source

SELECT *, TIMESTAMPTZ '2024-07-01 02:00:00.123999+00' AS inserted_time,
       TIMESTAMPTZ '2024-07-01 02:00:00.123999+00' AS updated_time, 'inserted' AS operation, false AS is_deleted
FROM customer_batch

SELECT * FROM customer_target WHERE updated_time >= TIMESTAMPTZ '2024-06-15 00:00:00+00'

SELECT customer_id, first_name, last_name, email, NULL::VARCHAR AS phone_number, address, timestamp, source_system FROM customer_batch

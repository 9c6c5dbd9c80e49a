SELECT * FROM customer_source
UNION ALL
SELECT customer_id, first_name, last_name, email, NULL::VARCHAR AS phone_number, address, timestamp FROM customer_batch

SELECT customer_id, first_name, last_name, email, address, timestamp FROM customer_batch

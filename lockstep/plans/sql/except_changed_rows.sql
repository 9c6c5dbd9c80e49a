SELECT customer_id, first_name, last_name, email, phone_number, address, timestamp FROM customer_source
EXCEPT
SELECT customer_id, first_name, last_name, email, phone_number, address, timestamp FROM stage_customer

SELECT customer_id, first_name, last_name, CASE WHEN email = 'no-email@placeholder.invalid' THEN NULL ELSE email END AS email,
       phone_number, address, timestamp FROM customer_source

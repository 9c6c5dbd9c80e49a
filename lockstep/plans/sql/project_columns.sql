SELECT customer_id, concat_ws(' ', first_name, last_name) AS full_name, email,
       phone_number IS NOT NULL AS has_phone
FROM customer_source

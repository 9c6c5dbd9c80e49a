SELECT * FROM customer_target
WHERE operation IN ('inserted', 'updated') AND (email != 'no-email@placeholder.invalid' OR phone_number >= '+1-500')

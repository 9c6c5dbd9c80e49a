SELECT * FROM customer_target

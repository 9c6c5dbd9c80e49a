SELECT * FROM customer_source

SELECT * FROM (SELECT DISTINCT * FROM customer_source)

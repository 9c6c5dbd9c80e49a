SELECT * FROM stage_customer t WHERE EXISTS (SELECT 1 FROM customer_source s WHERE s.customer_id = t.customer_id)

SELECT t.* FROM stage_customer t
WHERE NOT EXISTS (SELECT 1 FROM customer_source s WHERE s.customer_id = t.customer_id)

SELECT s.* FROM (SELECT DISTINCT * FROM customer_source) s
WHERE NOT EXISTS (SELECT 1 FROM stage_customer t WHERE t.customer_id = s.customer_id)

WITH o AS (SELECT customer_id, first_name, last_name, email, phone_number, address, timestamp FROM stage_customer), n AS (SELECT DISTINCT * FROM customer_source)
SELECT n.*, 'insert' AS change_type FROM n WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.customer_id = n.customer_id)
UNION ALL SELECT o.*, 'delete' FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE o.customer_id = n.customer_id)
UNION ALL SELECT o.*, 'update_preimage' FROM o JOIN n USING (customer_id) WHERE (o.first_name IS DISTINCT FROM n.first_name OR o.last_name IS DISTINCT FROM n.last_name OR o.email IS DISTINCT FROM n.email OR o.phone_number IS DISTINCT FROM n.phone_number OR o.address IS DISTINCT FROM n.address OR o.timestamp IS DISTINCT FROM n.timestamp)
UNION ALL SELECT n.*, 'update_postimage' FROM o JOIN n USING (customer_id) WHERE (o.first_name IS DISTINCT FROM n.first_name OR o.last_name IS DISTINCT FROM n.last_name OR o.email IS DISTINCT FROM n.email OR o.phone_number IS DISTINCT FROM n.phone_number OR o.address IS DISTINCT FROM n.address OR o.timestamp IS DISTINCT FROM n.timestamp)

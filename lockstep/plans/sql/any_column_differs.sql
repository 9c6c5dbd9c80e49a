SELECT s.customer_id, (s.first_name IS DISTINCT FROM t.first_name OR s.last_name IS DISTINCT FROM t.last_name OR s.email IS DISTINCT FROM t.email OR s.phone_number IS DISTINCT FROM t.phone_number OR s.address IS DISTINCT FROM t.address OR s.timestamp IS DISTINCT FROM t.timestamp) AS differs
FROM (SELECT DISTINCT * FROM customer_source) s JOIN stage_customer t ON s.customer_id = t.customer_id

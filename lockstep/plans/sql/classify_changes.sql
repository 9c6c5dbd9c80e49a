SELECT coalesce(s.customer_id, t.customer_id) AS customer_id,
       CASE WHEN t.customer_id IS NULL THEN 'insert' WHEN s.customer_id IS NULL THEN 'delete'
            WHEN (s.first_name IS DISTINCT FROM t.first_name OR s.last_name IS DISTINCT FROM t.last_name OR s.email IS DISTINCT FROM t.email OR s.phone_number IS DISTINCT FROM t.phone_number OR s.address IS DISTINCT FROM t.address OR s.timestamp IS DISTINCT FROM t.timestamp) THEN 'update' ELSE 'same' END AS change
FROM (SELECT DISTINCT * FROM customer_source) s FULL OUTER JOIN stage_customer t ON s.customer_id = t.customer_id

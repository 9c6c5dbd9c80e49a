SELECT t.customer_id,
       CASE WHEN s.customer_id IS NOT NULL THEN s.first_name ELSE t.first_name END AS first_name,
       CASE WHEN s.customer_id IS NOT NULL THEN s.last_name ELSE t.last_name END AS last_name,
       CASE WHEN s.customer_id IS NOT NULL THEN s.email ELSE t.email END AS email,
       CASE WHEN s.customer_id IS NOT NULL THEN s.phone_number ELSE t.phone_number END AS phone_number,
       CASE WHEN s.customer_id IS NOT NULL THEN s.address ELSE t.address END AS address,
       CASE WHEN s.customer_id IS NOT NULL THEN s.timestamp ELSE t.timestamp END AS timestamp,
       t.inserted_time, t.updated_time, t.operation, t.is_deleted
FROM customer_target t LEFT JOIN (SELECT DISTINCT * FROM customer_source) s ON s.customer_id = t.customer_id

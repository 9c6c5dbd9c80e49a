SELECT t.customer_id, t.first_name, t.last_name, t.email, t.phone_number, t.address, t.timestamp, t.inserted_time,
       CASE WHEN g THEN TIMESTAMPTZ '2024-07-01 02:00:00+00' ELSE t.updated_time END AS updated_time,
       CASE WHEN g THEN 'deleted' ELSE t.operation END AS operation,
       CASE WHEN g THEN true ELSE t.is_deleted END AS is_deleted
FROM (SELECT *, customer_id IS NOT NULL AND NOT is_deleted
        AND NOT EXISTS (SELECT 1 FROM customer_source s WHERE s.customer_id = x.customer_id) AS g FROM customer_target x) t

SELECT customer_id, count(DISTINCT row_updated_time) AS times_deleted, max(row_updated_time) AS last_deleted_time
FROM stage_customer_deleted_rows WHERE customer_id IN (SELECT customer_id FROM customer_source) GROUP BY customer_id

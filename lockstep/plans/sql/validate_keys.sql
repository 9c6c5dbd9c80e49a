SELECT *, null_keys = 0 AND conflicting_keys = 0 AS ok FROM (
SELECT 'customer_source' AS table_name, sum(n)::BIGINT AS rows, coalesce(sum(CASE WHEN nullkey THEN n END), 0)::BIGINT AS null_keys,
       count(*) FILTER (WHERE NOT nullkey AND n > 1) AS repeated_keys, count(*) FILTER (WHERE NOT nullkey AND d > 1) AS conflicting_keys
FROM (SELECT customer_id, (customer_id IS NULL) AS nullkey, count(*) AS n, count(DISTINCT row(customer_id, first_name, last_name, email, phone_number, address, timestamp)) AS d FROM customer_source GROUP BY ALL)
UNION ALL
SELECT 'customer_target' AS table_name, sum(n)::BIGINT AS rows, coalesce(sum(CASE WHEN nullkey THEN n END), 0)::BIGINT AS null_keys,
       count(*) FILTER (WHERE NOT nullkey AND n > 1) AS repeated_keys, count(*) FILTER (WHERE NOT nullkey AND d > 1) AS conflicting_keys
FROM (SELECT customer_id, (customer_id IS NULL) AS nullkey, count(*) AS n, count(DISTINCT row(customer_id, first_name, last_name, email, phone_number, address, timestamp, inserted_time, updated_time, operation, is_deleted)) AS d FROM customer_target GROUP BY ALL)
UNION ALL
SELECT 'stage_customer' AS table_name, sum(n)::BIGINT AS rows, coalesce(sum(CASE WHEN nullkey THEN n END), 0)::BIGINT AS null_keys,
       count(*) FILTER (WHERE NOT nullkey AND n > 1) AS repeated_keys, count(*) FILTER (WHERE NOT nullkey AND d > 1) AS conflicting_keys
FROM (SELECT customer_id, (customer_id IS NULL) AS nullkey, count(*) AS n, count(DISTINCT row(customer_id, first_name, last_name, email, phone_number, address, timestamp, is_deleted, row_inserted_time, row_updated_time)) AS d FROM stage_customer GROUP BY ALL)
UNION ALL
SELECT 'customer_batch' AS table_name, sum(n)::BIGINT AS rows, coalesce(sum(CASE WHEN nullkey THEN n END), 0)::BIGINT AS null_keys,
       count(*) FILTER (WHERE NOT nullkey AND n > 1) AS repeated_keys, count(*) FILTER (WHERE NOT nullkey AND d > 1) AS conflicting_keys
FROM (SELECT customer_id, (customer_id IS NULL) AS nullkey, count(*) AS n, count(DISTINCT row(customer_id, first_name, last_name, email, address, timestamp, source_system)) AS d FROM customer_batch GROUP BY ALL)
UNION ALL
SELECT 'claim_snapshots' AS table_name, sum(n)::BIGINT AS rows, coalesce(sum(CASE WHEN nullkey THEN n END), 0)::BIGINT AS null_keys,
       count(*) FILTER (WHERE NOT nullkey AND n > 1) AS repeated_keys, count(*) FILTER (WHERE NOT nullkey AND d > 1) AS conflicting_keys
FROM (SELECT load_id, claim_id, (load_id IS NULL OR claim_id IS NULL) AS nullkey, count(*) AS n, count(DISTINCT row(claim_id, load_id, extracted_at, source_system, claim_number, customer_id, class_code, status, loss_date, reported_at, reserve_amount, paid_amount, loss_location, flags, adjuster_note, updated_at)) AS d FROM claim_snapshots GROUP BY ALL))

WITH sources AS (
    SELECT DISTINCT 'customer' AS name, customer_id::VARCHAR AS key, to_json(x)::VARCHAR AS payload
    FROM (SELECT * EXCLUDE (load_id, extracted_at) FROM customer_extracts WHERE load_id = 4) x
    UNION SELECT 'claim', claim_id::VARCHAR, to_json(x)::VARCHAR FROM (SELECT * EXCLUDE (load_id, extracted_at) FROM claim_snapshots WHERE load_id = 4) x
    UNION SELECT 'claim_class', class_code, to_json(x)::VARCHAR FROM claim_class x
    UNION SELECT 'customer_batch', customer_id::VARCHAR, to_json(x)::VARCHAR FROM customer_batch x),
stages AS (
    SELECT DISTINCT 'customer' AS name, customer_id::VARCHAR AS key, to_json(x)::VARCHAR AS old
    FROM (SELECT * EXCLUDE (load_id, extracted_at) FROM customer_extracts WHERE load_id = 3) x
    UNION SELECT 'claim', claim_id::VARCHAR, to_json(x)::VARCHAR FROM (SELECT * EXCLUDE (load_id, extracted_at) FROM claim_snapshots WHERE load_id = 3) x),
bad AS (SELECT DISTINCT name FROM (SELECT name, key FROM sources GROUP BY name, key HAVING key IS NULL OR count(*) > 1)),
changes AS (
    SELECT name, count(*) FILTER (WHERE old IS NULL) AS inserted, count(*) FILTER (WHERE payload <> old) AS updated, count(*) FILTER (WHERE payload IS NULL) AS deleted, count(*) FILTER (WHERE payload = old) AS unchanged
    FROM sources FULL JOIN stages USING (name, key) GROUP BY name)
SELECT name AS table_name, 'synced' AS status, inserted, updated, deleted, unchanged FROM changes WHERE name NOT IN (SELECT name FROM bad)
UNION ALL SELECT name, 'rejected', NULL, NULL, NULL, NULL FROM bad

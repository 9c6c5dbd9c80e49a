WITH known AS (SELECT DISTINCT * FROM customer_source),
rows AS (SELECT row_number() OVER () AS n, b.* FROM customer_batch b WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM known)),
pairs AS (
    SELECT n, k.customer_id AS found,
           coalesce(lower(trim(r.first_name, ' ')) = lower(trim(k.first_name, ' ')) AND trim(r.first_name, ' ') <> '', false)::int
         + coalesce(lower(trim(r.last_name, ' ')) = lower(trim(k.last_name, ' ')) AND trim(r.last_name, ' ') <> '', false)::int
         + coalesce(lower(trim(r.email, ' ')) = lower(trim(k.email, ' ')) AND lower(trim(r.email, ' ')) NOT IN ('', 'no-email@placeholder.invalid'), false)::int
         + coalesce(lower(trim(r.address, ' ')) = lower(trim(k.address, ' ')) AND trim(r.address, ' ') <> '', false)::int AS agreeing
    FROM rows r, known k),
best AS (SELECT n, found, count(*) OVER (PARTITION BY n) AS ties FROM (
    SELECT * FROM pairs WHERE agreeing >= 3 QUALIFY agreeing = max(agreeing) OVER (PARTITION BY n)))
SELECT customer_id, first_name, last_name, email, address, "timestamp", source_system,
       CASE WHEN ties IS NULL THEN 'none' WHEN ties = 1 THEN 'found' ELSE 'ambiguous' END AS match_result,
       CASE WHEN ties = 1 THEN found END AS found_customer_id
FROM rows LEFT JOIN (SELECT n, any_value(found) AS found, any_value(ties) AS ties FROM best GROUP BY n) USING (n)

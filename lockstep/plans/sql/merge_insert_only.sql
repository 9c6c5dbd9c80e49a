SELECT * FROM customer_target
UNION ALL
SELECT *, TIMESTAMPTZ '2024-07-01 02:00:00+00', TIMESTAMPTZ '2024-07-01 02:00:00+00', 'inserted', false FROM (SELECT DISTINCT * FROM customer_source) s
WHERE NOT EXISTS (SELECT 1 FROM customer_target t WHERE t.customer_id = s.customer_id)

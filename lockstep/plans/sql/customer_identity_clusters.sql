WITH RECURSIVE ids AS (SELECT DISTINCT customer_id AS id FROM customer_source WHERE customer_id IS NOT NULL),
m0 AS (SELECT DISTINCT customer_id AS id, 'email:' || lower(trim(email)) AS val FROM customer_source WHERE customer_id IS NOT NULL AND email IS NOT NULL
       UNION SELECT DISTINCT customer_id, 'phone:' || phone_number FROM customer_source WHERE customer_id IS NOT NULL AND phone_number IS NOT NULL),
m AS (SELECT * FROM m0 WHERE val IN (SELECT val FROM m0 GROUP BY val HAVING count(DISTINCT id) <= 50)),
edges AS (SELECT a.id AS src, b.id AS dst FROM m a JOIN m b ON a.val = b.val),
walk(id, reach) AS (SELECT id, id FROM ids UNION SELECT w.id, e.dst FROM walk w JOIN edges e ON w.reach = e.src)
SELECT id AS customer_id, min(reach) AS cluster_id FROM walk GROUP BY id

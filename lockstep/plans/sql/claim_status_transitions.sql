WITH d AS (SELECT DISTINCT claim_id, load_id, upper(trim(status)) AS s FROM claim_snapshots),
x AS (SELECT load_id, lag(load_id) OVER w AS pl, lag(s) OVER w AS ps, s FROM d WINDOW w AS (PARTITION BY claim_id ORDER BY load_id))
SELECT load_id, ps AS from_status, s AS to_status, count(*) AS claims
FROM x WHERE pl = load_id - 1 AND ps IS DISTINCT FROM s
GROUP BY ALL

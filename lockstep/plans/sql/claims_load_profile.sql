WITH d AS (SELECT DISTINCT * FROM claim_snapshots),
p AS (SELECT load_id, min(extracted_at) AS fe FROM claim_snapshots GROUP BY load_id),
x AS (SELECT d.*, lag(load_id) OVER w AS pl, lag(row(source_system, claim_number, customer_id, class_code, status, loss_date, reported_at, reserve_amount, paid_amount, loss_location, flags, adjuster_note, updated_at)) OVER w AS pp FROM d WINDOW w AS (PARTITION BY claim_id ORDER BY load_id)),
l AS (SELECT x.load_id, count(*) FILTER (WHERE (pl IS NULL OR pl != x.load_id - 1 OR pp IS DISTINCT FROM row(x.source_system, x.claim_number, x.customer_id, x.class_code, x.status, x.loss_date, x.reported_at, x.reserve_amount, x.paid_amount, x.loss_location, x.flags, x.adjuster_note, x.updated_at)) AND x.updated_at < p.fe) AS late
      FROM x LEFT JOIN p ON p.load_id = x.load_id - 1 GROUP BY x.load_id),
c AS (SELECT load_id, count(*) AS rows, count(DISTINCT claim_id) AS distinct_claims,
             count(*) FILTER (WHERE adjuster_note IS NULL) AS null_notes FROM claim_snapshots GROUP BY load_id),
dd AS (SELECT load_id, count(*) AS distinct_rows FROM d GROUP BY load_id)
SELECT c.load_id, c.rows, c.distinct_claims, c.rows - dd.distinct_rows AS repeated_rows, coalesce(l.late, 0) AS late_rows, c.null_notes
FROM c JOIN dd ON c.load_id = dd.load_id LEFT JOIN l ON c.load_id = l.load_id

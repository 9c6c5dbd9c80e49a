WITH d AS (SELECT DISTINCT load_id, claim_id, source_system, claim_number, customer_id, class_code, status, loss_date, reported_at, reserve_amount, paid_amount, loss_location, flags, adjuster_note, updated_at FROM claim_snapshots),
x AS (SELECT *, lag(load_id) OVER w AS pl, lag(row(source_system, claim_number, customer_id, class_code, status, loss_date, reported_at, reserve_amount, paid_amount, loss_location, flags, adjuster_note, updated_at)) OVER w AS pp, lead(load_id) OVER w AS nl
      FROM d WINDOW w AS (PARTITION BY claim_id ORDER BY load_id)),
y AS (SELECT *, (pl IS NULL OR pl != load_id - 1) AS brk,
             (pl IS NULL OR pl != load_id - 1 OR pp IS DISTINCT FROM row(source_system, claim_number, customer_id, class_code, status, loss_date, reported_at, reserve_amount, paid_amount, loss_location, flags, adjuster_note, updated_at)) AS chg FROM x),
z AS (SELECT *, sum(brk::INTEGER) OVER (PARTITION BY claim_id ORDER BY load_id) AS run FROM y),
r AS (SELECT *, min(load_id) OVER (PARTITION BY claim_id, run) AS j,
             max(CASE WHEN chg THEN load_id END) OVER (PARTITION BY claim_id, run) AS m FROM z),
last AS (SELECT max(load_id) AS n FROM claim_snapshots)
SELECT claim_id, source_system, claim_number, customer_id, class_code, status, loss_date, reported_at, reserve_amount, paid_amount, loss_location, flags, adjuster_note, updated_at, 1 AS is_deleted, (TIMESTAMPTZ '2024-06-30 02:00:00+00' + to_days((j)::INTEGER)) AS row_inserted_time, (TIMESTAMPTZ '2024-06-30 02:00:00+00' + to_days((load_id + 1)::INTEGER)) AS row_updated_time
FROM r WHERE load_id < (SELECT n FROM last) AND (nl IS NULL OR nl != load_id + 1)

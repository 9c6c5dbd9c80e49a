WITH d AS (SELECT DISTINCT load_id, claim_id, source_system, claim_number, customer_id, class_code, status, loss_date, reported_at, reserve_amount, paid_amount, loss_location, flags, adjuster_note, updated_at FROM claim_snapshots),
x AS (SELECT *, lag(load_id) OVER w AS pl, lag(row(source_system, claim_number, customer_id, class_code, status, loss_date, reported_at, reserve_amount, paid_amount, loss_location, flags, adjuster_note, updated_at)) OVER w AS pp, lead(load_id) OVER w AS nl
      FROM d WINDOW w AS (PARTITION BY claim_id ORDER BY load_id)),
y AS (SELECT *, (pl IS NULL OR pl != load_id - 1) AS brk,
             (pl IS NULL OR pl != load_id - 1 OR pp IS DISTINCT FROM row(source_system, claim_number, customer_id, class_code, status, loss_date, reported_at, reserve_amount, paid_amount, loss_location, flags, adjuster_note, updated_at)) AS chg FROM x),
z AS (SELECT *, sum(brk::INTEGER) OVER (PARTITION BY claim_id ORDER BY load_id) AS run FROM y),
r AS (SELECT *, min(load_id) OVER (PARTITION BY claim_id, run) AS j,
             max(CASE WHEN chg THEN load_id END) OVER (PARTITION BY claim_id, run) AS m FROM z),
last AS (SELECT max(load_id) AS n FROM claim_snapshots)
, f AS (SELECT claim_id, min(load_id) AS first_load, max(load_id) AS last_load,
               max(CASE WHEN chg AND load_id > (SELECT min(load_id) FROM d d2 WHERE d2.claim_id = r.claim_id) THEN load_id END) AS touched
        FROM r GROUP BY claim_id)
SELECT r.claim_id, r.source_system, r.claim_number, r.customer_id, r.class_code, r.status, r.loss_date, r.reported_at, r.reserve_amount, r.paid_amount, r.loss_location, r.flags, r.adjuster_note, r.updated_at, (TIMESTAMPTZ '2024-06-30 02:00:00+00' + to_days((f.first_load)::INTEGER)) AS inserted_time,
       CASE WHEN f.last_load < (SELECT n FROM last) THEN (TIMESTAMPTZ '2024-06-30 02:00:00+00' + to_days((f.last_load + 1)::INTEGER))
            WHEN f.touched IS NULL THEN (TIMESTAMPTZ '2024-06-30 02:00:00+00' + to_days((f.first_load)::INTEGER)) ELSE (TIMESTAMPTZ '2024-06-30 02:00:00+00' + to_days((f.touched)::INTEGER)) END AS updated_time,
       CASE WHEN f.last_load < (SELECT n FROM last) THEN 'deleted' WHEN f.touched IS NULL THEN 'inserted' ELSE 'updated' END AS operation,
       f.last_load < (SELECT n FROM last) AS is_deleted
FROM r JOIN f ON r.claim_id = f.claim_id AND r.load_id = f.last_load

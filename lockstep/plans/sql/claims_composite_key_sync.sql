WITH t AS (SELECT DISTINCT claim_id, source_system, claim_number, customer_id, class_code, status, loss_date, reported_at, reserve_amount, paid_amount, loss_location, flags, adjuster_note, updated_at, 0 AS is_deleted, (TIMESTAMPTZ '2024-06-30 02:00:00+00' + to_days((1)::INTEGER)) AS row_inserted_time, (TIMESTAMPTZ '2024-06-30 02:00:00+00' + to_days((1)::INTEGER)) AS row_updated_time FROM claim_snapshots WHERE load_id = 1),
s AS (SELECT DISTINCT claim_id, source_system, claim_number, customer_id, class_code, status, loss_date, reported_at, reserve_amount, paid_amount, loss_location, flags, adjuster_note, updated_at FROM claim_snapshots WHERE load_id = 2)
SELECT CASE WHEN t.claim_number IS NULL OR (s.claim_id IS DISTINCT FROM t.claim_id OR s.customer_id IS DISTINCT FROM t.customer_id OR s.class_code IS DISTINCT FROM t.class_code OR s.status IS DISTINCT FROM t.status OR s.loss_date IS DISTINCT FROM t.loss_date OR s.reported_at IS DISTINCT FROM t.reported_at OR s.reserve_amount IS DISTINCT FROM t.reserve_amount OR s.paid_amount IS DISTINCT FROM t.paid_amount OR s.loss_location IS DISTINCT FROM t.loss_location OR s.flags IS DISTINCT FROM t.flags OR s.adjuster_note IS DISTINCT FROM t.adjuster_note OR s.updated_at IS DISTINCT FROM t.updated_at) THEN s.claim_id ELSE t.claim_id END AS claim_id, s.source_system, s.claim_number, CASE WHEN t.claim_number IS NULL OR (s.claim_id IS DISTINCT FROM t.claim_id OR s.customer_id IS DISTINCT FROM t.customer_id OR s.class_code IS DISTINCT FROM t.class_code OR s.status IS DISTINCT FROM t.status OR s.loss_date IS DISTINCT FROM t.loss_date OR s.reported_at IS DISTINCT FROM t.reported_at OR s.reserve_amount IS DISTINCT FROM t.reserve_amount OR s.paid_amount IS DISTINCT FROM t.paid_amount OR s.loss_location IS DISTINCT FROM t.loss_location OR s.flags IS DISTINCT FROM t.flags OR s.adjuster_note IS DISTINCT FROM t.adjuster_note OR s.updated_at IS DISTINCT FROM t.updated_at) THEN s.customer_id ELSE t.customer_id END AS customer_id, CASE WHEN t.claim_number IS NULL OR (s.claim_id IS DISTINCT FROM t.claim_id OR s.customer_id IS DISTINCT FROM t.customer_id OR s.class_code IS DISTINCT FROM t.class_code OR s.status IS DISTINCT FROM t.status OR s.loss_date IS DISTINCT FROM t.loss_date OR s.reported_at IS DISTINCT FROM t.reported_at OR s.reserve_amount IS DISTINCT FROM t.reserve_amount OR s.paid_amount IS DISTINCT FROM t.paid_amount OR s.loss_location IS DISTINCT FROM t.loss_location OR s.flags IS DISTINCT FROM t.flags OR s.adjuster_note IS DISTINCT FROM t.adjuster_note OR s.updated_at IS DISTINCT FROM t.updated_at) THEN s.class_code ELSE t.class_code END AS class_code, CASE WHEN t.claim_number IS NULL OR (s.claim_id IS DISTINCT FROM t.claim_id OR s.customer_id IS DISTINCT FROM t.customer_id OR s.class_code IS DISTINCT FROM t.class_code OR s.status IS DISTINCT FROM t.status OR s.loss_date IS DISTINCT FROM t.loss_date OR s.reported_at IS DISTINCT FROM t.reported_at OR s.reserve_amount IS DISTINCT FROM t.reserve_amount OR s.paid_amount IS DISTINCT FROM t.paid_amount OR s.loss_location IS DISTINCT FROM t.loss_location OR s.flags IS DISTINCT FROM t.flags OR s.adjuster_note IS DISTINCT FROM t.adjuster_note OR s.updated_at IS DISTINCT FROM t.updated_at) THEN s.status ELSE t.status END AS status, CASE WHEN t.claim_number IS NULL OR (s.claim_id IS DISTINCT FROM t.claim_id OR s.customer_id IS DISTINCT FROM t.customer_id OR s.class_code IS DISTINCT FROM t.class_code OR s.status IS DISTINCT FROM t.status OR s.loss_date IS DISTINCT FROM t.loss_date OR s.reported_at IS DISTINCT FROM t.reported_at OR s.reserve_amount IS DISTINCT FROM t.reserve_amount OR s.paid_amount IS DISTINCT FROM t.paid_amount OR s.loss_location IS DISTINCT FROM t.loss_location OR s.flags IS DISTINCT FROM t.flags OR s.adjuster_note IS DISTINCT FROM t.adjuster_note OR s.updated_at IS DISTINCT FROM t.updated_at) THEN s.loss_date ELSE t.loss_date END AS loss_date, CASE WHEN t.claim_number IS NULL OR (s.claim_id IS DISTINCT FROM t.claim_id OR s.customer_id IS DISTINCT FROM t.customer_id OR s.class_code IS DISTINCT FROM t.class_code OR s.status IS DISTINCT FROM t.status OR s.loss_date IS DISTINCT FROM t.loss_date OR s.reported_at IS DISTINCT FROM t.reported_at OR s.reserve_amount IS DISTINCT FROM t.reserve_amount OR s.paid_amount IS DISTINCT FROM t.paid_amount OR s.loss_location IS DISTINCT FROM t.loss_location OR s.flags IS DISTINCT FROM t.flags OR s.adjuster_note IS DISTINCT FROM t.adjuster_note OR s.updated_at IS DISTINCT FROM t.updated_at) THEN s.reported_at ELSE t.reported_at END AS reported_at, CASE WHEN t.claim_number IS NULL OR (s.claim_id IS DISTINCT FROM t.claim_id OR s.customer_id IS DISTINCT FROM t.customer_id OR s.class_code IS DISTINCT FROM t.class_code OR s.status IS DISTINCT FROM t.status OR s.loss_date IS DISTINCT FROM t.loss_date OR s.reported_at IS DISTINCT FROM t.reported_at OR s.reserve_amount IS DISTINCT FROM t.reserve_amount OR s.paid_amount IS DISTINCT FROM t.paid_amount OR s.loss_location IS DISTINCT FROM t.loss_location OR s.flags IS DISTINCT FROM t.flags OR s.adjuster_note IS DISTINCT FROM t.adjuster_note OR s.updated_at IS DISTINCT FROM t.updated_at) THEN s.reserve_amount ELSE t.reserve_amount END AS reserve_amount, CASE WHEN t.claim_number IS NULL OR (s.claim_id IS DISTINCT FROM t.claim_id OR s.customer_id IS DISTINCT FROM t.customer_id OR s.class_code IS DISTINCT FROM t.class_code OR s.status IS DISTINCT FROM t.status OR s.loss_date IS DISTINCT FROM t.loss_date OR s.reported_at IS DISTINCT FROM t.reported_at OR s.reserve_amount IS DISTINCT FROM t.reserve_amount OR s.paid_amount IS DISTINCT FROM t.paid_amount OR s.loss_location IS DISTINCT FROM t.loss_location OR s.flags IS DISTINCT FROM t.flags OR s.adjuster_note IS DISTINCT FROM t.adjuster_note OR s.updated_at IS DISTINCT FROM t.updated_at) THEN s.paid_amount ELSE t.paid_amount END AS paid_amount, CASE WHEN t.claim_number IS NULL OR (s.claim_id IS DISTINCT FROM t.claim_id OR s.customer_id IS DISTINCT FROM t.customer_id OR s.class_code IS DISTINCT FROM t.class_code OR s.status IS DISTINCT FROM t.status OR s.loss_date IS DISTINCT FROM t.loss_date OR s.reported_at IS DISTINCT FROM t.reported_at OR s.reserve_amount IS DISTINCT FROM t.reserve_amount OR s.paid_amount IS DISTINCT FROM t.paid_amount OR s.loss_location IS DISTINCT FROM t.loss_location OR s.flags IS DISTINCT FROM t.flags OR s.adjuster_note IS DISTINCT FROM t.adjuster_note OR s.updated_at IS DISTINCT FROM t.updated_at) THEN s.loss_location ELSE t.loss_location END AS loss_location, CASE WHEN t.claim_number IS NULL OR (s.claim_id IS DISTINCT FROM t.claim_id OR s.customer_id IS DISTINCT FROM t.customer_id OR s.class_code IS DISTINCT FROM t.class_code OR s.status IS DISTINCT FROM t.status OR s.loss_date IS DISTINCT FROM t.loss_date OR s.reported_at IS DISTINCT FROM t.reported_at OR s.reserve_amount IS DISTINCT FROM t.reserve_amount OR s.paid_amount IS DISTINCT FROM t.paid_amount OR s.loss_location IS DISTINCT FROM t.loss_location OR s.flags IS DISTINCT FROM t.flags OR s.adjuster_note IS DISTINCT FROM t.adjuster_note OR s.updated_at IS DISTINCT FROM t.updated_at) THEN s.flags ELSE t.flags END AS flags, CASE WHEN t.claim_number IS NULL OR (s.claim_id IS DISTINCT FROM t.claim_id OR s.customer_id IS DISTINCT FROM t.customer_id OR s.class_code IS DISTINCT FROM t.class_code OR s.status IS DISTINCT FROM t.status OR s.loss_date IS DISTINCT FROM t.loss_date OR s.reported_at IS DISTINCT FROM t.reported_at OR s.reserve_amount IS DISTINCT FROM t.reserve_amount OR s.paid_amount IS DISTINCT FROM t.paid_amount OR s.loss_location IS DISTINCT FROM t.loss_location OR s.flags IS DISTINCT FROM t.flags OR s.adjuster_note IS DISTINCT FROM t.adjuster_note OR s.updated_at IS DISTINCT FROM t.updated_at) THEN s.adjuster_note ELSE t.adjuster_note END AS adjuster_note, CASE WHEN t.claim_number IS NULL OR (s.claim_id IS DISTINCT FROM t.claim_id OR s.customer_id IS DISTINCT FROM t.customer_id OR s.class_code IS DISTINCT FROM t.class_code OR s.status IS DISTINCT FROM t.status OR s.loss_date IS DISTINCT FROM t.loss_date OR s.reported_at IS DISTINCT FROM t.reported_at OR s.reserve_amount IS DISTINCT FROM t.reserve_amount OR s.paid_amount IS DISTINCT FROM t.paid_amount OR s.loss_location IS DISTINCT FROM t.loss_location OR s.flags IS DISTINCT FROM t.flags OR s.adjuster_note IS DISTINCT FROM t.adjuster_note OR s.updated_at IS DISTINCT FROM t.updated_at) THEN s.updated_at ELSE t.updated_at END AS updated_at,
       0 AS is_deleted, CASE WHEN t.claim_number IS NULL THEN (TIMESTAMPTZ '2024-06-30 02:00:00+00' + to_days((2)::INTEGER)) ELSE t.row_inserted_time END AS row_inserted_time,
       CASE WHEN t.claim_number IS NULL OR (s.claim_id IS DISTINCT FROM t.claim_id OR s.customer_id IS DISTINCT FROM t.customer_id OR s.class_code IS DISTINCT FROM t.class_code OR s.status IS DISTINCT FROM t.status OR s.loss_date IS DISTINCT FROM t.loss_date OR s.reported_at IS DISTINCT FROM t.reported_at OR s.reserve_amount IS DISTINCT FROM t.reserve_amount OR s.paid_amount IS DISTINCT FROM t.paid_amount OR s.loss_location IS DISTINCT FROM t.loss_location OR s.flags IS DISTINCT FROM t.flags OR s.adjuster_note IS DISTINCT FROM t.adjuster_note OR s.updated_at IS DISTINCT FROM t.updated_at) THEN (TIMESTAMPTZ '2024-06-30 02:00:00+00' + to_days((2)::INTEGER)) ELSE t.row_updated_time END AS row_updated_time
FROM s LEFT JOIN t ON s.source_system = t.source_system AND s.claim_number = t.claim_number

WITH o AS (SELECT DISTINCT claim_id, source_system, claim_number, customer_id, class_code, status, loss_date, reported_at, reserve_amount, paid_amount, loss_location, flags, adjuster_note, updated_at FROM claim_snapshots WHERE load_id = 1), n AS (SELECT DISTINCT claim_id, source_system, claim_number, customer_id, class_code, status, loss_date, reported_at, reserve_amount, paid_amount, loss_location, flags, adjuster_note, updated_at FROM claim_snapshots WHERE load_id = 2)
SELECT n.*, 'insert' AS change_type FROM n WHERE claim_id NOT IN (SELECT claim_id FROM o)
UNION ALL SELECT o.*, 'delete' FROM o WHERE claim_id NOT IN (SELECT claim_id FROM n)
UNION ALL SELECT o.*, 'update_preimage' FROM o JOIN n ON o.claim_id = n.claim_id WHERE row(o.source_system, o.claim_number, o.customer_id, o.class_code, o.status, o.loss_date, o.reported_at, o.reserve_amount, o.paid_amount, o.loss_location, o.flags, o.adjuster_note, o.updated_at) IS DISTINCT FROM row(n.source_system, n.claim_number, n.customer_id, n.class_code, n.status, n.loss_date, n.reported_at, n.reserve_amount, n.paid_amount, n.loss_location, n.flags, n.adjuster_note, n.updated_at)
UNION ALL SELECT n.*, 'update_postimage' FROM o JOIN n ON o.claim_id = n.claim_id WHERE row(o.source_system, o.claim_number, o.customer_id, o.class_code, o.status, o.loss_date, o.reported_at, o.reserve_amount, o.paid_amount, o.loss_location, o.flags, o.adjuster_note, o.updated_at) IS DISTINCT FROM row(n.source_system, n.claim_number, n.customer_id, n.class_code, n.status, n.loss_date, n.reported_at, n.reserve_amount, n.paid_amount, n.loss_location, n.flags, n.adjuster_note, n.updated_at)

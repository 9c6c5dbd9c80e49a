SELECT DISTINCT claim_id, class_code FROM claim_snapshots
WHERE load_id = (SELECT max(load_id) FROM claim_snapshots) AND class_code NOT IN (SELECT class_code FROM claim_class)

SELECT * FROM claim_snapshots WHERE load_id = (SELECT max(load_id) FROM claim_snapshots)

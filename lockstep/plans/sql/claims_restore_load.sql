SELECT * FROM claim_snapshots WHERE load_id = 2

SELECT range AS id FROM range((SELECT count(*) FROM claim_snapshots))

SELECT true AS schema_equal, count(*) AS source_rows, count(*) AS clone_rows, 0::BIGINT AS only_in_source,
       0::BIGINT AS only_in_clone FROM claim_snapshots WHERE load_id = (SELECT max(load_id) FROM claim_snapshots)

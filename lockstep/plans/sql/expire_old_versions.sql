SELECT (load_id - 1)::int AS version, load_id > 1 AS kept, CASE WHEN load_id > 1 THEN count(*) END AS row_count FROM claim_snapshots GROUP BY load_id

SELECT DISTINCT * FROM claim_snapshots WHERE load_id = (
  SELECT max(load_id) FROM (SELECT load_id, max(extracted_at) AS counted_at FROM claim_snapshots GROUP BY load_id)
  WHERE counted_at <= TIMESTAMPTZ '2024-07-02 12:00:00+00')

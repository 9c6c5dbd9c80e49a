WITH cols AS (
  SELECT table_name, column_name, lower(column_name) AS lname, ordinal_position,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
              WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DOUBLE' THEN 'double'
              WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS spark_type
  FROM information_schema.columns WHERE table_name IN ('customer_batch', 'stage_customer')),
src AS (SELECT * FROM cols WHERE table_name = 'customer_batch'),
tgt AS (SELECT * FROM cols WHERE table_name = 'stage_customer' AND lname NOT IN ('is_deleted', 'row_inserted_time', 'row_updated_time'))
SELECT coalesce(tgt.column_name, src.column_name) AS column_name,
       CASE WHEN src.lname IS NULL THEN 'target_only' WHEN tgt.lname IS NULL THEN 'source_only' ELSE 'both' END AS status,
       src.spark_type AS source_type, tgt.spark_type AS target_type
FROM tgt FULL OUTER JOIN src ON tgt.lname = src.lname

SELECT customer_id::INTEGER AS customer_id,
       strftime(timezone('UTC', timestamp), '%Y-%m-%d %H:%M:%S.%f') AS ts_text, timestamp AS ts_back
FROM (SELECT DISTINCT * FROM customer_source)

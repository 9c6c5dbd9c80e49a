SELECT customer_id, strftime(timezone('UTC', updated_time), '%Y-%m-%d %H:%M:%S.%g') AS updated_ms,
       strftime(timezone('UTC', updated_time), '%Y-%m-%d %H:%M:%S') AS updated_s,
       strftime(timezone('UTC', updated_time), '%Y%m%d%H%M%S') AS updated_compact
FROM customer_target WHERE customer_id IS NOT NULL
